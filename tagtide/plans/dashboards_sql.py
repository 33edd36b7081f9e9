"""DuckDB reference SQL for the queries in ``dashboards``."""


def _parse_json_list(column: str, json_types: str, item_type: str) -> str:
    json_expr = f"try_cast({column} AS JSON)"
    items_expr = f"try_cast(json_extract_string({json_expr}, '$[*]') AS {item_type}[])"
    return f"""
        CASE WHEN json_type({json_expr}) = 'ARRAY'
              AND list_has_all([{json_types}], json_type({json_expr}, '$[*]'))
              AND list_count({items_expr}) = len({items_expr})
             THEN {items_expr} END"""


_REQUESTS = f"""(
    SELECT *, route = '/updateData' AND labels IS NOT NULL AND counts IS NOT NULL AS accepted
    FROM (SELECT *, {_parse_json_list("form_label", "'VARCHAR'", "VARCHAR")} AS labels,
                    {_parse_json_list("form_data", "'BIGINT', 'UBIGINT'", "BIGINT")} AS counts
          FROM dashboard_requests))"""

_CHANGES = f"""(
    SELECT board_id, request_id AS set_by, received_at AS set_at,
           CASE WHEN accepted THEN labels END AS labels,
           CASE WHEN accepted THEN counts END AS counts
    FROM {_REQUESTS} WHERE accepted OR route = '/')"""

DASHBOARD_STATE = f"""
    SELECT board_id, coalesce(labels, []) AS s_label, coalesce(counts, []) AS s_data, set_by, set_at
    FROM (SELECT DISTINCT board_id FROM dashboard_requests) LEFT JOIN {_CHANGES} USING (board_id)
    QUALIFY row_number() OVER (PARTITION BY board_id ORDER BY set_at DESC, set_by DESC) = 1"""

DASHBOARD_UPDATE_CHECKS = f"""
    SELECT request_id, board_id,
           CASE WHEN form_label IS NULL OR form_data IS NULL THEN 400
                WHEN accepted THEN 201 ELSE 500 END AS status,
           CASE WHEN accepted THEN CAST(len(labels) AS INT) END AS label_count,
           CASE WHEN accepted THEN CAST(len(counts) AS INT) END AS value_count,
           label_count = value_count AS aligned
    FROM {_REQUESTS} WHERE route = '/updateData'"""

DASHBOARD_READS = f"""
    SELECT request_id, polls.board_id, set_by, epoch_us(received_at) - epoch_us(set_at) AS age_us,
           coalesce(labels, []) AS s_label, coalesce(counts, []) AS s_data
    FROM (SELECT * FROM dashboard_requests WHERE route = '/refreshData') AS polls
    LEFT JOIN {_CHANGES} AS changes
      ON changes.board_id = polls.board_id AND (set_at, set_by) < (received_at, request_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY set_at DESC, set_by DESC) = 1"""
