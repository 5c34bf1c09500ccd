SELECT CAST(row_number() OVER (ORDER BY CAST(ano AS INTEGER) DESC, trimestre DESC, file_path) AS INTEGER) AS position,
    file_path, ano, trimestre FROM selected
