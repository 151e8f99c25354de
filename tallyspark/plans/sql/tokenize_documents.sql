SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM documents
