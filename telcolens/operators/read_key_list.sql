-- Uploaded keys: one stripped key per non-blank line.
SELECT key_list, line_no, k AS key FROM (
    SELECT key_list, line_no, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS k FROM lookup_keys
) WHERE k <> ''
