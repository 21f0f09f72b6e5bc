SELECT DISTINCT ON (dli_number) * FROM posting_versions ORDER BY changed_at DESC NULLS LAST
