"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL favors simplicity over scalability, so that it serves as an independent check
on the Spark jobs.
"""

TAGS = r"list_filter(regexp_split_to_array(text, '[ \r\n]'), lambda piece: contains(piece, '#'))"
LINES = r"list_filter(regexp_split_to_array(text, '[\r\n]'), lambda piece: piece <> '')"
TRANSMITTED_LINES = (
    r"regexp_split_to_array(regexp_replace(text, '\r\z', ''), '\r\n|\r|\n')"
)
IN_WIDE_BOX = "lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50"
IN_NORTH_AMERICA = "lon BETWEEN -166.7 AND -49.2 AND lat BETWEEN 9.1 AND 72.2"

POST_TAGS = f"(SELECT *, unnest({TAGS}) AS hashtag FROM posts)"
DATED_TAGS = f"(SELECT * FROM {POST_TAGS} WHERE ts IS NOT NULL)"
RELAY_TAGS = """(
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS hashtag FROM relay_lines)
    WHERE port = 9009 AND contains(hashtag, '#'))"""
FIRST_DELIVERIES = """(
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1)"""


def utc_date(ts_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({ts_expr})) AS DATE)"


def interval_start(ts_expr: str, seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned interval containing a timestamp."""
    width_us = seconds * 1_000_000
    return f"make_timestamptz(epoch_us({ts_expr}) - (epoch_us({ts_expr}) % {width_us} + {width_us}) % {width_us})"


def board(relation: str, key_col: str, more_than: int = 0) -> str:
    """Return SQL for the ten most frequent values of ``key_col``."""
    return f"""
        SELECT {key_col}, count(*) AS {key_col}_count FROM {relation}
        GROUP BY {key_col} HAVING count(*) > {more_than} ORDER BY 2 DESC, 1 LIMIT 10"""


def boards(relation: str, group_by: str, key_col: str, more_than: int = 0) -> str:
    """Return SQL for the ten most frequent values of ``key_col`` per group, with their ranks."""
    return f"""
        SELECT {group_by},
               CAST(row_number() OVER (PARTITION BY {group_by} ORDER BY count(*) DESC, {key_col}) AS INT)
                   AS place,
               {key_col}, count(*) AS {key_col}_count
        FROM {relation} GROUP BY {group_by}, {key_col} HAVING count(*) > {more_than}
        QUALIFY place <= 10"""


def chart(board_sql: str) -> str:
    """Return SQL that collects a hashtag leaderboard into one row of ``labels`` and ``counts``."""
    order_by = "ORDER BY hashtag_count DESC, hashtag"
    return f"""(
        SELECT coalesce(list(hashtag {order_by}), []) AS labels,
               coalesce(list(hashtag_count {order_by}), []) AS counts
        FROM ({board_sql}))"""


def payload(board_sql: str) -> str:
    """Return SQL that serializes a hashtag leaderboard into the dashboard's form fields."""
    return f"""
        SELECT CAST(to_json(labels) AS VARCHAR) AS label, CAST(to_json(counts) AS VARCHAR) AS data
        FROM {chart(board_sql)}"""


def tokens(text_expr: str) -> str:
    """Return SQL that splits a text into lowercase alphanumeric tokens."""
    raw_tokens = rf"regexp_extract_all({text_expr}, '[\p{{L}}\p{{N}}]+')"
    return f"list_transform({raw_tokens}, lambda run: lower(run))"


# Predicate: ``term`` matches the row. Requires ``text`` and its tokens in an ``offered`` column.
TERM_MATCHES = f"""coalesce(
    CASE WHEN term = '#' THEN contains(text, '#')
         ELSE len({tokens("term")}) > 0 AND list_has_all(offered, {tokens("term")}) END, false)"""


def word_scores(relation: str) -> str:
    """Return SQL for ``(text, word, subjectivity, score)`` per lexicon match per distinct text."""
    return f"""(
        WITH split AS (
            SELECT text, regexp_extract_all(lower(text), '[a-z]+(?:''[a-z]+)?') AS words
            FROM (SELECT DISTINCT text FROM {relation})),
        placed AS (
            SELECT text, word,
                   lag(word) OVER reading AS before, lag(word, 2) OVER reading AS before2
            FROM (SELECT text, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split)
            WINDOW reading AS (PARTITION BY text ORDER BY n))
        SELECT text, placed.word, subjectivity,
               greatest(-1, least(1, polarity * coalesce(factor, 1)))
               * CASE WHEN before IN ('not', 'no', 'never')
                        OR (factor IS NOT NULL AND before2 IN ('not', 'no', 'never'))
                      THEN -0.5 ELSE 1 END AS score
        FROM placed JOIN lexicon ON lexicon.word = placed.word
        LEFT JOIN intensifiers ON intensifiers.word = before)"""


def with_sentiment(relation: str) -> str:
    """Return SQL that adds ``polarity`` and ``subjectivity`` columns to a relation."""
    return f"""(
        SELECT unscored.*,
               CASE WHEN text IS NOT NULL THEN coalesce(mean_score, 0) END AS polarity,
               CASE WHEN text IS NOT NULL THEN coalesce(mean_subjectivity, 0) END AS subjectivity
        FROM {relation} AS unscored LEFT JOIN (
            SELECT text, CAST(sum(score) AS DOUBLE) / count(*) AS mean_score,
                   CAST(sum(subjectivity) AS DOUBLE) / count(*) AS mean_subjectivity
            FROM {word_scores(relation)} GROUP BY text) USING (text))"""


def _typed_json_field(path: str, json_types: str, sql_type: str) -> str:
    value_expr = f"try_cast(json_extract_string(document, '{path}') AS {sql_type})"
    return f"CASE WHEN json_type(document, '{path}') IN ({json_types}) THEN {value_expr} END"


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_NUMBER_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_JSON_STRING_TYPES = "'VARCHAR'"

# DuckDB reads the first value of a duplicate JSON key, so rebuild each object to keep the last.
_DEDUPLICATED_JSON = """(
    SELECT json_group_object(key, value)
    FROM (SELECT key, arg_max(value, id) AS value FROM json_each(object) GROUP BY key))"""

# All feed messages with their decoded fields.
FEED = f"""(
    SELECT *,
           {_typed_json_field("$.id", _JSON_INTEGER_TYPES, "BIGINT")} AS id,
           {_typed_json_field("$.ts", _JSON_STRING_TYPES, "TIMESTAMPTZ")} AS ts,
           {_typed_json_field("$.lang", _JSON_STRING_TYPES, "VARCHAR")} AS lang,
           {_typed_json_field("$.coordinates.coordinates[0]", _JSON_NUMBER_TYPES, "DOUBLE")} AS lon,
           {_typed_json_field("$.coordinates.coordinates[1]", _JSON_NUMBER_TYPES, "DOUBLE")} AS lat,
           {_typed_json_field("$.text", _JSON_STRING_TYPES, "VARCHAR")} AS text,
           {_typed_json_field("$.user.id", _JSON_INTEGER_TYPES, "BIGINT")} AS user_id,
           {_typed_json_field("$.delete.status.id", _JSON_INTEGER_TYPES, "BIGINT")} AS deleted_id,
           {_typed_json_field("$.limit.track", _JSON_INTEGER_TYPES, "BIGINT")} AS withheld
    FROM (SELECT *, {_DEDUPLICATED_JSON} AS document, json_keys(object) AS keys
          FROM (SELECT *, CASE WHEN json_type(try_cast(raw_line AS JSON)) = 'OBJECT'
                               THEN raw_line END AS object
                FROM feed_messages)))"""
FEED_POSTS = f"(SELECT * FROM {FEED} WHERE text IS NOT NULL)"
