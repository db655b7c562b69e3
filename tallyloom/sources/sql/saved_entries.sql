-- The elements of the saved JSON arrays of one kind, numbered from 1.
(SELECT file_id, site_id, saved_at, entry, entry_no::INTEGER AS entry_no
 FROM {{saved_documents|ARG}}, unnest({{elements|doc}}) WITH ORDINALITY AS listed(entry, entry_no))
