-- Common table expressions from the landed tables to silver listings and gold tables.
-- Written independently of the Spark plans, as the layers are specified:
-- snapshots -> tree leaves -> category dimension; pages -> used landings ->
-- good searches -> result elements; envelopes -> result elements; elements ->
-- bronze -> silver (left join on every category version) -> gold.
snapshot_docs AS (
  SELECT object_key, landed_at, TRY_CAST(body AS JSON) AS doc
  FROM category_snapshots
  WHERE suffix(object_key, '.json')
),
snapshot_roots AS (
  SELECT root, max(doc_date) AS doc_date
  FROM (SELECT unnest(json_extract(doc, '$.categories[*]')) AS root,
               TRY_CAST(doc->>'$.date' AS DATE) AS doc_date
        FROM snapshot_docs)
  GROUP BY root
),
tree_nodes(root_id, depth, node, path, doc_date) AS (
  SELECT TRY_CAST(root->>'$.id' AS BIGINT), 0, root, root->>'$.name', doc_date
  FROM snapshot_roots
  UNION ALL
  SELECT t.root_id, t.depth + 1, c.child,
         CASE WHEN t.path IS NULL OR t.path = '' THEN c.child->>'$.name'
              ELSE t.path || ' > ' || (c.child->>'$.name') END,
         t.doc_date
  FROM tree_nodes t, unnest(json_extract(t.node, '$.subcategories[*]')) AS c(child)
),
tree_leaves AS (
  SELECT node->>'$.name' AS category_name,
         TRY_CAST(node->>'$.id' AS BIGINT) AS category_id,
         CASE WHEN depth = 0 THEN node->>'$.vertical_id' ELSE 'general' END AS category_path_root,
         CASE WHEN depth = 0 THEN 'category_ids=' || CAST(root_id AS VARCHAR)
              ELSE 'category_ids=' || CAST(root_id AS VARCHAR) || '&object_type_ids='
                   || CAST(TRY_CAST(node->>'$.id' AS BIGINT) AS VARCHAR) END AS category_search_path,
         CASE WHEN depth = 0 THEN NULL ELSE TRY_CAST(node->>'$.parent_id' AS BIGINT) END AS parent_id,
         path AS category_hierarchy,
         doc_date
  FROM tree_nodes
  WHERE coalesce(json_array_length(node, '$.subcategories'), 0) = 0
),
leaf_versions AS (
  SELECT DISTINCT category_name, category_id, category_path_root, category_search_path, parent_id,
         category_hierarchy
  FROM tree_leaves
),
bronze_categories AS (
  SELECT *,
         CAST(len(string_split(category_hierarchy, ' > ')) AS BIGINT) AS hierarchy_len,
         coalesce(string_split(category_hierarchy, ' > ')[1], '--') AS category_hierarchy_0,
         coalesce(string_split(category_hierarchy, ' > ')[2], '--') AS category_hierarchy_1,
         coalesce(string_split(category_hierarchy, ' > ')[3], '--') AS category_hierarchy_2,
         coalesce(string_split(category_hierarchy, ' > ')[4], '--') AS category_hierarchy_3,
         coalesce(string_split(category_hierarchy, ' > ')[5], '--') AS category_hierarchy_4
  FROM leaf_versions
),
latest_versions AS (
  SELECT category_name, category_id, category_path_root, category_search_path, parent_id,
         category_hierarchy
  FROM (SELECT category_name, category_id, category_path_root, category_search_path, parent_id,
               category_hierarchy, max(doc_date) AS seen
        FROM tree_leaves GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY category_id
                             ORDER BY seen DESC, category_name DESC, category_path_root DESC,
                                      category_search_path DESC, parent_id DESC,
                                      category_hierarchy DESC) = 1
),
current_category_versions AS (
  SELECT *,
         CAST(len(string_split(category_hierarchy, ' > ')) AS BIGINT) AS hierarchy_len,
         coalesce(string_split(category_hierarchy, ' > ')[1], '--') AS category_hierarchy_0,
         coalesce(string_split(category_hierarchy, ' > ')[2], '--') AS category_hierarchy_1,
         coalesce(string_split(category_hierarchy, ' > ')[3], '--') AS category_hierarchy_2,
         coalesce(string_split(category_hierarchy, ' > ')[4], '--') AS category_hierarchy_3,
         coalesce(string_split(category_hierarchy, ' > ')[5], '--') AS category_hierarchy_4
  FROM latest_versions
),
page_landings AS (
  SELECT *
  FROM (SELECT DISTINCT * FROM listing_pages)
  QUALIFY row_number() OVER (PARTITION BY date, area_id, category_id, start
                             ORDER BY fetched_at DESC, page_id DESC) = 1
),
page_verdicts AS (
  SELECT date, area_id, category_id, start, status, body,
         coalesce(status = 200 AND json_valid(body)
                  AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                  AND json_type(TRY_CAST(body AS JSON), '$.search_objects') = 'ARRAY', false) AS good
  FROM page_landings
),
good_searches AS (
  SELECT date, area_id, category_id
  FROM page_verdicts
  GROUP BY date, area_id, category_id
  HAVING bool_and(good)
),
page_elements AS (
  SELECT p.date, p.area_id, p.category_id AS search_category_id, p.category_id, p.start,
         unnest(json_extract(TRY_CAST(p.body AS JSON), '$.search_objects[*]')) AS element
  FROM page_verdicts p JOIN good_searches g USING (date, area_id, category_id)
),
envelope_elements AS (
  SELECT TRY_CAST(TRY_CAST(body AS JSON)->>'$.date' AS DATE) AS date,
         area_id,
         TRY_CAST(NULLIF(regexp_extract(object_key, '(^|/)(-?[0-9]+)\.json$', 2), '') AS BIGINT)
           AS search_category_id,
         unnest(json_extract(TRY_CAST(body AS JSON), '$.search_objects[*]')) AS element
  FROM listing_envelopes
),
listing_elements AS (
  SELECT date, area_id, search_category_id,
         TRY_CAST(element->>'$.category_id' AS BIGINT) AS category_id, element
  FROM envelope_elements
  UNION ALL
  SELECT date, area_id, search_category_id, category_id, element
  FROM page_elements
),
listing_bodies AS (
  SELECT *,
         CASE WHEN json_exists(element, '$.content') THEN json_extract(element, '$.content')
              ELSE element END AS b
  FROM listing_elements
),
bronze_products AS (
  SELECT date,
         element->>'$.id' AS product_id,
         category_id,
         b->>'$.user.id' AS user_id,
         b->>'$.creation_date' AS created_at,
         CASE WHEN json_type(b, '$.price') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
              THEN TRY_CAST(b->>'$.price' AS DOUBLE) END AS price,
         b->>'$.currency' AS currency,
         b->>'$.title' AS title,
         CASE WHEN json_exists(b, '$.description') THEN b->>'$.description'
              ELSE b->>'$.storytelling' END AS description,
         b->>'$.web_slug' AS web_slug,
         b->>'$.location.country_code' AS country_code,
         b->>'$.location.city' AS city,
         b->>'$.location.postal_code' AS postal_code
  FROM listing_bodies
),
bronze_ages AS (
  SELECT *,
         CASE WHEN regexp_full_match(split_part(created_at, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d') AS DATE)
         END AS created_day
  FROM bronze_products
),
silver_products AS (
  SELECT p.product_id, p.user_id, p.category_id, p.created_at, p.title, p.web_slug,
         c.category_name, c.category_hierarchy, p.price, p.currency, p.country_code, p.city,
         p.postal_code, p.date, CAST(p.date - p.created_day AS BIGINT) AS days_since_creation
  FROM bronze_ages p LEFT JOIN bronze_categories c ON p.category_id = c.category_id
),
silver_latest AS (
  SELECT p.product_id, p.user_id, p.category_id, p.created_at, p.title, p.web_slug,
         c.category_name, c.category_hierarchy, p.price, p.currency, p.country_code, p.city,
         p.postal_code, p.date, CAST(p.date - p.created_day AS BIGINT) AS days_since_creation
  FROM bronze_ages p LEFT JOIN current_category_versions c ON p.category_id = c.category_id
),
gold_window AS (
  SELECT *,
         coalesce(category_name, '<NA>') || ' (' || coalesce(category_hierarchy, '<NA>') || ' - '
           || coalesce(CAST(category_id AS VARCHAR), '<NA>') || ')' AS category_display_name,
         coalesce(split_part(category_hierarchy, ' > ', 1), '<NA>') AS category_parent_display_name
  FROM silver_products
  WHERE date BETWEEN CAST(DATE '2024-03-30' - INTERVAL 29 DAY AS DATE) AND DATE '2024-03-30'
),
gold_categories AS (
  SELECT date, category_display_name,
         CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DOUBLE) / count(price) AS price_mean,
         max(price) AS price_max, min(price) AS price_min, count(*) AS product_id,
         avg(days_since_creation) AS days_since_creation,
         category_parent_display_name
  FROM gold_window
  GROUP BY date, category_display_name, category_parent_display_name
),
gold_products AS (
  SELECT date,
         coalesce(title, '<NA>') || ' (' || coalesce(product_id, '<NA>') || ')' AS product_display_name,
         web_slug, price, days_since_creation
  FROM gold_window
)
