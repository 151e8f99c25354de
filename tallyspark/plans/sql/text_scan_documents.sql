SELECT unnest(string_split(text, chr(10))) AS text FROM documents
