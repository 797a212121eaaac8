WITH $latest_staged
SELECT * FROM latest
