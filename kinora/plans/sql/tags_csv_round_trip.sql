-- The tags rows as read back from CSV; an empty-string tag reads back as null.
SELECT userId, movieId, nullif(tag, '') AS tag, "timestamp" FROM tags
