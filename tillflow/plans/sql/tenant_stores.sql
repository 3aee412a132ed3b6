-- Store dimension: newest live version of each store with its organisation's
-- newest name and the greatest storeUrl / datalakeStoreId entry of internal_ids.
WITH stores AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY id
            ORDER BY __source_ts_ms DESC NULLS LAST, name DESC NULLS LAST,
                     organization_id DESC NULLS LAST, analyticsid DESC NULLS LAST,
                     internal_ids DESC NULLS LAST
        ) AS rn
    FROM platform_organization_entity
),
orgs AS (
    SELECT
        id, name,
        row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC NULLS LAST, name DESC NULLS LAST) AS rn
    FROM platform_organization_organization
),
live AS (
    SELECT *, try_cast(internal_ids AS JSON) AS ids
    FROM stores
    WHERE rn = 1 AND NOT coalesce(__deleted, false)
)
SELECT
    CAST(s.id AS VARCHAR) AS store_id,
    CAST(s.organization_id AS VARCHAR) AS org_id,
    o.name AS org_name,
    s.name AS store_name,
    s.analyticsid AS analytics_id,
    epoch_ms(s.__source_ts_ms) AS sync_date,
    (SELECT max(e ->> '$.sourceId') FROM unnest(CAST(s.ids AS JSON[])) AS u(e)
        WHERE e ->> '$.source' = 'storeUrl') AS store_url,
    (SELECT max(e ->> '$.sourceId') FROM unnest(CAST(s.ids AS JSON[])) AS u(e)
        WHERE e ->> '$.source' = 'datalakeStoreId') AS external_store_id
FROM live AS s
LEFT JOIN orgs AS o ON o.id = s.organization_id AND o.rn = 1
