-- The saved files of one kind, each with its payload as JSON.
(SELECT *, {{document|payload}} AS doc FROM stored_files WHERE file_kind = 'ARG')
