-- uses: serving
SELECT * FROM serving
