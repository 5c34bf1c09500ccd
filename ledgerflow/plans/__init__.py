"""The ETL runs, the analyses and the data-quality reports, plus runnable jobs."""
