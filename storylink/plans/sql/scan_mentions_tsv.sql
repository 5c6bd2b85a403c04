-- uses: file_mentions
SELECT * FROM file_mentions
