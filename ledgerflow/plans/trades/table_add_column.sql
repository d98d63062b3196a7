WITH valid AS ({valid_trades})
SELECT *, CAST(NULL AS VARCHAR) AS description FROM valid
