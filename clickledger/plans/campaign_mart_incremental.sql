-- After the last batch the incrementally kept mart equals a full rebuild.
WITH mart AS (
{campaign_mart}
)
SELECT * FROM mart
