-- The last file of one kind that each site saved.
(FROM {{saved_documents|ARG}} QUALIFY file_id = max(file_id) OVER (PARTITION BY site_id))
