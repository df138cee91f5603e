-- uses: compile_database
SELECT startyear, documents, sizes.filesize::BIGINT AS xml_bytes,
       mission_rows, stnall_rows, indall_rows, ageall_rows
FROM compile_database JOIN source_filesize AS sizes ON dbyear = startyear
