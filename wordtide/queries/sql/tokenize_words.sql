SELECT filename, pos, token FROM doc_tokens
