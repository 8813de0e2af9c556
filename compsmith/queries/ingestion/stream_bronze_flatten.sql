-- uses: document_cells
SELECT * EXCLUDE (source_name, is_last) FROM document_cells
