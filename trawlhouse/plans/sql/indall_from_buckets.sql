-- uses: indall
-- How the levels are stored changes no row.
FROM indall
