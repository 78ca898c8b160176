"""Shared SQL fragments for the DuckDB statements that restate what reports compute.

Each report module keeps its own statement as a top-level constant next to the
DataFrame code; the statements read the raw feeds as views named like the
feeds and build the current tables with these common table expressions.
"""

from merchantlake.schemas import CUSTOMER_FEED, ORDER_FEED, REFUND_FEED


def _filled(schema, heavy=()) -> str:
    """SQL for the number of non-null light columns of a feed row (the first tie-break of versions)."""
    return " + ".join(f"({f.name} IS NOT NULL)::INT" for f in schema.fields if f.name not in heavy)


_HEAVY_ORDER = ("line_items", "shipping_address", "tags", "note")
# Number of non-null light columns of an order version.
ORDER_LIGHT_FILLED = _filled(ORDER_FEED, _HEAVY_ORDER)


FINANCIAL_DOMAIN = "('pending','authorized','partially_paid','paid','partially_refunded','refunded','voided','expired')"

CURRENT_ORDERS_CTE = f"""
order_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, gid
                              ORDER BY updated_at DESC, ingested_at DESC, {_filled(ORDER_FEED, _HEAVY_ORDER)} DESC) AS rn
  FROM order_feed
),
order_version AS (SELECT * EXCLUDE (rn) FROM order_ranked WHERE rn = 1),
cur_orders AS (
  SELECT store_id, gid, legacy_id, name,
         CASE WHEN regexp_full_match(name, '#[0-9]+') THEN TRY_CAST(substr(name, 2) AS INTEGER) END AS order_number,
         email, customer_gid,
         CASE WHEN lower(financial_status) IN {FINANCIAL_DOMAIN} THEN lower(financial_status) END AS financial_status,
         CASE fulfillment_status WHEN 'FULFILLED' THEN 'fulfilled'
              WHEN 'PARTIALLY_FULFILLED' THEN 'partial' WHEN 'IN_PROGRESS' THEN 'partial'
              WHEN 'RESTOCKED' THEN 'restocked'
              WHEN 'UNFULFILLED' THEN 'unfulfilled' WHEN 'ON_HOLD' THEN 'unfulfilled' WHEN 'OPEN' THEN 'unfulfilled'
              WHEN 'PENDING_FULFILLMENT' THEN 'unfulfilled' WHEN 'SCHEDULED' THEN 'unfulfilled' END AS fulfillment_status,
         coalesce(currency_code, 'USD') AS currency_code,
         subtotal_price, total_price, total_tax, total_discounts,
         coalesce(total_shipping, 0)::DECIMAL(19,4) AS total_shipping,
         CASE WHEN source_name IS NULL OR source_name = '' THEN NULL ELSE upper(source_name) END AS source_name,
         coalesce(processed_at, created_at) AS processed_at,
         created_at, updated_at, cancelled_at, closed_at, tags, line_items, shipping_address
  FROM order_version
)"""

CURRENT_LINES_CTE = """
cur_lines AS (
  SELECT o.store_id, o.gid AS order_gid, u.pos::INTEGER AS line_position,
         u.li.gid AS line_gid, coalesce(u.li.title, '') AS title, u.li.sku AS sku, u.li.vendor AS vendor,
         coalesce(u.li.quantity, 1) AS quantity,
         CASE WHEN regexp_full_match(split_part(u.li.variant_gid, '/', -1), '[0-9]+')
              THEN TRY_CAST(split_part(u.li.variant_gid, '/', -1) AS BIGINT) END AS variant_id,
         CASE WHEN regexp_full_match(split_part(u.li.product_gid, '/', -1), '[0-9]+')
              THEN TRY_CAST(split_part(u.li.product_gid, '/', -1) AS BIGINT) END AS product_id,
         u.li.price AS price,
         (coalesce(u.li.total_discount, 0)
          + coalesce(list_sum(list_filter(u.li.discount_allocations, lambda x: x IS NOT NULL)), 0))::DECIMAL(19,4)
           AS total_discount,
         CASE WHEN lower(u.li.fulfillment_status) IN ('unfulfilled','partial','fulfilled','not_eligible')
              THEN lower(u.li.fulfillment_status) END AS fulfillment_status,
         coalesce(u.li.requires_shipping, true) AS requires_shipping,
         coalesce(u.li.taxable, true) AS taxable,
         o.processed_at
  FROM cur_orders o,
       LATERAL (SELECT unnest(o.line_items) AS li, generate_subscripts(o.line_items, 1) AS pos) u
)"""

CURRENT_REFUNDS_CTE = f"""
refund_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, gid
         ORDER BY pulled_at DESC, amount DESC NULLS LAST, currency_code DESC NULLS LAST, note DESC NULLS LAST,
                  {_filled(REFUND_FEED)} DESC) AS rn
  FROM refund_feed WHERE legacy_id IS NOT NULL
),
cur_refunds AS (
  SELECT store_id, gid, legacy_id, order_gid, coalesce(amount, 0)::DECIMAL(19,4) AS amount,
         coalesce(currency_code, 'USD') AS currency_code, note, created_at
  FROM refund_ranked WHERE rn = 1
)"""

CURRENT_CUSTOMERS_CTE = f"""
cust_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, gid
                              ORDER BY updated_at DESC, ingested_at DESC, {_filled(CUSTOMER_FEED)} DESC) AS rn
  FROM customer_feed
),
consent_ranked AS (
  SELECT store_id, gid, marketing_state,
         row_number() OVER (PARTITION BY store_id, gid
                            ORDER BY updated_at DESC, ingested_at DESC, {_filled(CUSTOMER_FEED)} DESC) AS rn
  FROM customer_feed WHERE source <> 'order'
),
cur_customers AS (
  SELECT c.store_id, c.gid, c.legacy_id, c.email, c.phone, c.first_name, c.last_name,
         coalesce(k.marketing_state = 'SUBSCRIBED', false) AS accepts_marketing,
         coalesce(CASE WHEN regexp_full_match(c.number_of_orders, '[0-9]+') THEN TRY_CAST(c.number_of_orders AS INTEGER) END, 0)
           AS orders_count,
         coalesce(c.amount_spent, 0)::DECIMAL(19,4) AS total_spent, c.currency_code, c.created_at, c.updated_at,
         c.source, c.ingested_at
  FROM cust_ranked c LEFT JOIN (SELECT * FROM consent_ranked WHERE rn = 1) k USING (store_id, gid)
  WHERE c.rn = 1
)"""

CATALOG_CTE = """
cat_parsed AS (
  SELECT export_id, store_id, line_no, line,
         coalesce(json_type(TRY_CAST(line AS JSON)) = 'OBJECT', false) AS is_object
  FROM catalog_lines WHERE NOT regexp_full_match(line, '\\s*')
),
cat_obj AS (
  SELECT export_id, store_id, line_no, TRY_CAST(line AS JSON) AS j, TRY_CAST(line AS JSON)->>'id' AS id,
         TRY_CAST(line AS JSON)->>'__parentId' AS parent_id
  FROM cat_parsed WHERE is_object
),
cat_roots AS (
  SELECT store_id, export_id, line_no, id AS gid, TRY_CAST(j->>'legacyResourceId' AS BIGINT) AS legacy_id,
         coalesce(j->>'title', '') AS title, coalesce(j->>'handle', '') AS handle,
         CASE WHEN lower(j->>'status') IN ('active','archived','draft') THEN lower(j->>'status') ELSE 'active' END
           AS status,
         j->>'vendor' AS vendor, j->>'productType' AS product_type,
         list_filter(from_json(j->'tags', '["VARCHAR"]'), lambda t: t <> '') AS tags,
         TRY_CAST(j->>'createdAt' AS TIMESTAMPTZ) AS created_at, TRY_CAST(j->>'updatedAt' AS TIMESTAMPTZ) AS updated_at
  FROM cat_obj WHERE id IS NOT NULL AND parent_id IS NULL
),
cur_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, gid
                                 ORDER BY updated_at DESC NULLS LAST, export_id DESC, line_no DESC) AS rn
    FROM cat_roots) WHERE rn = 1
),
cat_children AS (
  SELECT c.*, r.parent_known FROM cat_obj c
  LEFT JOIN (SELECT DISTINCT store_id, export_id, gid AS parent_id, true AS parent_known FROM cat_roots) r
         USING (store_id, export_id, parent_id)
  WHERE c.id IS NOT NULL AND c.parent_id IS NOT NULL
),
cur_variants AS (
  SELECT store_id, product_gid, gid, legacy_id, title, sku, barcode, position, price, compare_at_price,
         inventory_item_gid FROM (
    SELECT c.store_id, c.parent_id AS product_gid, c.id AS gid,
           CASE WHEN regexp_full_match(split_part(c.id, '/', -1), '[0-9]+')
                THEN TRY_CAST(split_part(c.id, '/', -1) AS BIGINT) END AS legacy_id,
           coalesce(c.j->>'title', '') AS title, c.j->>'sku' AS sku, c.j->>'barcode' AS barcode,
           TRY_CAST(c.j->>'position' AS INTEGER) AS position,
           TRY_CAST(coalesce(nullif(c.j->>'price', ''), '0') AS DECIMAL(19,4)) AS price,
           TRY_CAST(nullif(c.j->>'compareAtPrice', '') AS DECIMAL(19,4)) AS compare_at_price,
           c.j->'inventoryItem'->>'id' AS inventory_item_gid,
           row_number() OVER (PARTITION BY c.store_id, c.id ORDER BY c.line_no DESC, c.export_id DESC) AS rn
    FROM cat_children c JOIN cur_products p
      ON p.store_id = c.store_id AND p.gid = c.parent_id AND p.export_id = c.export_id
    WHERE c.parent_known AND split_part(c.id, '/', 4) = 'ProductVariant') WHERE rn = 1
)"""

LOCATIONS_CTE = """
cur_locations AS (
  SELECT store_id, gid, legacy_id, name, coalesce(is_active, false) AS is_active,
         coalesce(fulfills_online_orders, false) AS fulfills_online_orders,
         coalesce(ships_inventory, false) AS ships_inventory, address.address1 AS address1, address.city AS city,
         address.province AS province, address.country_code AS country_code, address.zip AS zip,
         pulled_at AS last_seen_at
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, gid ORDER BY pulled_at DESC) AS rn FROM location_nodes)
  WHERE rn = 1
),
lv_typed AS (
  SELECT p.store_id, p.item_gid, p.location_gid, p.sku, p.variant_gid, p.tracked, p.pulled_at,
         (list_filter(p.quantities, lambda q: q.name = 'available'))[-1].quantity AS available,
         (list_filter(p.quantities, lambda q: q.name = 'on_hand'))[-1].quantity AS on_hand,
         (list_filter(p.quantities, lambda q: q.name = 'committed'))[-1].quantity AS committed,
         (list_filter(p.quantities, lambda q: q.name = 'incoming'))[-1].quantity AS incoming
  FROM stock_pulls p SEMI JOIN (SELECT DISTINCT store_id, gid AS location_gid FROM location_nodes) k
       USING (store_id, location_gid)
),
cur_levels AS (
  SELECT store_id, item_gid, location_gid, sku, variant_gid, tracked, available, on_hand, committed, incoming,
         pulled_at AS last_seen_at
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, item_gid, location_gid
          ORDER BY pulled_at DESC,
                   (available IS NOT NULL)::INT + (on_hand IS NOT NULL)::INT + (committed IS NOT NULL)::INT
                     + (incoming IS NOT NULL)::INT DESC,
                   available DESC NULLS LAST) AS rn FROM lv_typed)
  WHERE rn = 1
)"""

SESSIONS_CTE = """
rep_cells AS (
  SELECT r.report_id, r.store_id, r.pulled_at, r.columns, u.cell
  FROM session_reports r, LATERAL (SELECT unnest(r.cells) AS cell) u
),
rep_rows AS (
  SELECT report_id, store_id, pulled_at,
         CASE WHEN list_position(columns, 'day') > 0 THEN cell[list_position(columns, 'day')] END AS day_text,
         CASE WHEN list_position(columns, 'sessions') > 0 THEN cell[list_position(columns, 'sessions')] END AS s_text,
         CASE WHEN list_position(columns, 'orders') > 0 THEN cell[list_position(columns, 'orders')] END AS o_text,
         CASE WHEN list_position(columns, 'total_sales') > 0 THEN cell[list_position(columns, 'total_sales')] END AS t_text
  FROM rep_cells
),
rep_typed AS (
  SELECT report_id, store_id, pulled_at,
         CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(day_text AS DATE) END AS date,
         CASE WHEN regexp_full_match(s_text, '[+-]?[0-9]+') THEN TRY_CAST(s_text AS INTEGER) END AS sessions,
         CASE WHEN regexp_full_match(o_text, '[+-]?[0-9]+') THEN TRY_CAST(o_text AS INTEGER) END AS orders,
         TRY_CAST(t_text AS DECIMAL(19,4)) AS total_sales
  FROM rep_rows
),
cur_sessions AS (
  SELECT store_id, date, sessions, orders, total_sales, NULL::INTEGER AS units_sold, 'report' AS source, pulled_at
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, date ORDER BY pulled_at DESC, report_id DESC) AS rn
        FROM rep_typed WHERE date IS NOT NULL) WHERE rn = 1
)"""

SUBSCRIPTIONS_CTE = """
sub_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, public_id ORDER BY pulled_at DESC, updated DESC) AS rn
    FROM subscription_records) WHERE rn = 1
),
sub_customers AS (
  SELECT store_id, legacy_id, gid FROM (
    SELECT store_id, gid, legacy_id, row_number() OVER (PARTITION BY store_id, gid
           ORDER BY updated_at DESC, ingested_at DESC) AS rn FROM customer_feed) WHERE rn = 1
),
cur_subscriptions AS (
  SELECT s.store_id, s.public_id,
         coalesce(nullif(s.external_id, ''), nullif(s.extra_data.contract_gid, '')) AS contract_gid,
         c.gid AS customer_gid,
         CASE WHEN coalesce(s.cancelled, '') <> '' THEN 'cancelled' WHEN s.live = false THEN 'paused' ELSE 'active' END
           AS status,
         CASE s.every_period WHEN 1 THEN 'day' WHEN 2 THEN 'week' WHEN 3 THEN 'month' WHEN 4 THEN 'year' END
           AS frequency_interval,
         s.every AS frequency_count, s.currency_code,
         CASE WHEN regexp_full_match(s.created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(s.created || '+00' AS TIMESTAMPTZ) END AS created_at,
         CASE WHEN regexp_full_match(s.updated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(s.updated || '+00' AS TIMESTAMPTZ) END AS updated_at
  FROM sub_latest s
  LEFT JOIN sub_customers c ON c.store_id = s.store_id
       AND c.legacy_id = CASE WHEN regexp_full_match(s.customer, '[0-9]+') THEN TRY_CAST(s.customer AS BIGINT) END
)"""

SYNC_STATE_CTE = """
cur_sync_state AS (
  SELECT store_id, resource,
         max(finished_at) FILTER (WHERE outcome = 'completed') AS last_completed_at,
         CASE WHEN arg_max(outcome, (started_at, run_id)) = 'error' THEN arg_max(error, (started_at, run_id)) END
           AS last_error,
         CASE WHEN arg_max(outcome, (started_at, run_id)) = 'error' THEN max(started_at) END AS last_error_at,
         count(*) AS runs, count(*) FILTER (WHERE outcome = 'error') AS failed_runs
  FROM sync_runs GROUP BY 1, 2
)"""

EVENTS_CTE = f"""
ev_class AS (
  SELECT e.*, CASE WHEN NOT e.hmac_valid THEN 'bad_signature'
                   WHEN e.store_id NOT IN (SELECT store_id FROM shops) THEN 'unknown_store' END AS reason
  FROM hook_events e
),
ev_acc AS (SELECT * FROM ev_class WHERE reason IS NULL),
ev_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, delivery_id ORDER BY received_at, event_id) AS rn
    FROM ev_acc WHERE delivery_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM ev_acc WHERE delivery_id IS NULL
),
ev_parsed AS (
  SELECT c.*, c.event_id IN (SELECT event_id FROM ev_kept) AS kept,
         coalesce(json_type(TRY_CAST(c.payload AS JSON)) = 'OBJECT', false) AS is_object,
         TRY_CAST(c.payload AS JSON) AS j
  FROM ev_class c
),
ev_out AS (
  SELECT p.*,
         CASE WHEN p.reason IS NOT NULL THEN 'rejected'
              WHEN NOT p.kept THEN 'duplicate'
              WHEN p.topic NOT IN ('orders/create','orders/updated','orders/paid','orders/cancelled','orders/fulfilled',
                                   'app/uninstalled') THEN 'unsupported'
              WHEN NOT p.is_object THEN 'failed'
              WHEN p.topic LIKE 'orders/%' AND p.j->>'id' IS NULL THEN 'failed'
              WHEN p.topic LIKE 'orders/%' AND p.j->>'financial_status' IS NOT NULL
                   AND lower(p.j->>'financial_status') NOT IN {FINANCIAL_DOMAIN} THEN 'failed'
              ELSE 'processed' END AS outcome
  FROM ev_parsed p
),
ev_orders AS (
  SELECT store_id, coalesce(j->>'admin_graphql_api_id', 'gid://shop/Order/' || (j->>'id')) AS gid,
         CASE WHEN lower(j->>'financial_status') IN {FINANCIAL_DOMAIN}
              THEN lower(j->>'financial_status') END AS financial_status,
         TRY_CAST(nullif(j->>'total_price', '') AS DECIMAL(19,4)) AS total_price,
         coalesce(TRY_CAST(j->>'processed_at' AS TIMESTAMPTZ),
                  TRY_CAST(j->>'created_at' AS TIMESTAMPTZ)) AS processed_at,
         TRY_CAST(j->>'updated_at' AS TIMESTAMPTZ) AS updated_at, received_at, event_id
  FROM ev_out WHERE outcome = 'processed' AND topic LIKE 'orders/%'
),
cur_orders_ev AS (
  SELECT store_id, gid, CASE WHEN lower(financial_status) IN {FINANCIAL_DOMAIN} THEN lower(financial_status) END
           AS financial_status, total_price, coalesce(processed_at, created_at) AS processed_at, updated_at, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, gid
                  ORDER BY updated_at DESC, ingested_at DESC, {_filled(ORDER_FEED, _HEAVY_ORDER)} DESC) AS rn FROM order_feed)
  WHERE rn = 1
),
applied_orders AS (
  SELECT store_id, gid, financial_status, total_price, processed_at, updated_at, source FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, gid
              ORDER BY updated_at DESC NULLS LAST, from_event DESC, arrived_at DESC, event_id DESC NULLS LAST) AS rn
    FROM (SELECT store_id, gid, financial_status, total_price, processed_at, updated_at, ingested_at AS arrived_at,
                 NULL::BIGINT AS event_id, 'bulk' AS source, false AS from_event
          FROM (SELECT store_id, gid, financial_status, total_price, processed_at, updated_at, ingested_at
                FROM cur_orders_ev)
          UNION ALL
          SELECT store_id, gid, financial_status, total_price, processed_at, updated_at, received_at, event_id,
                 'event', true FROM ev_orders)) WHERE rn = 1
)"""

FULFILLMENTS_CTE = """
ful_candidates AS (
  SELECT k.store_id, k.received_at, k.event_id,
         coalesce(k.j->>'admin_graphql_api_id', 'gid://shop/Order/' || (k.j->>'id')) AS order_gid, f.value AS f
  FROM (SELECT * FROM ev_parsed WHERE kept AND is_object AND topic LIKE 'orders/%') k,
       LATERAL (SELECT unnest(from_json(k.j->'fulfillments', '["JSON"]')) AS value) f
),
ful_typed AS (
  SELECT store_id, coalesce(f->>'admin_graphql_api_id', 'gid://shop/Fulfillment/' || (f->>'id')) AS gid, order_gid,
         TRY_CAST(f->>'location_id' AS BIGINT) AS location_id, f->>'status' AS status,
         f->>'shipment_status' AS shipment_status, f->>'tracking_number' AS tracking_number,
         TRY_CAST(f->>'created_at' AS TIMESTAMPTZ) AS created_at,
         coalesce(TRY_CAST(f->>'updated_at' AS TIMESTAMPTZ), TRY_CAST(f->>'created_at' AS TIMESTAMPTZ)) AS updated_at,
         received_at, event_id
  FROM ful_candidates
),
cur_fulfillments AS (
  SELECT store_id, gid, order_gid, location_id, status, shipment_status, tracking_number, created_at, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, gid
                  ORDER BY updated_at DESC NULLS LAST, received_at DESC, event_id DESC) AS rn
        FROM ful_typed WHERE status IS NOT NULL) WHERE rn = 1
)"""
