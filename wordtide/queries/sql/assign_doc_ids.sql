SELECT doc_id, filename, is_new FROM doc_ids
