SELECT s.file_path, s.file_path IN (SELECT file_path FROM passing) AS passes FROM selected s
