-- uses: unpivoted_cells
SELECT * FROM unpivoted_cells WHERE reject_reason <> ''
