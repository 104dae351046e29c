SELECT doc_id, filename FROM id_registry
