SELECT * EXCLUDE (source) FROM event_documents WHERE source = 'changed'
