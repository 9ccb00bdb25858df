-- The other knowledge base, in the place of the notes.
SELECT doc_id, text FROM documents
