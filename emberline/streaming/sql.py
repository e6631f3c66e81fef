"""DuckDB SQL fragments for parsing JSON messages, shared by the reference SQL for the streaming queries."""

# All messages, with the payload parsed into column j, which is null unless the payload is a JSON object.
DECODED_MESSAGES = """
SELECT * EXCLUDE parsed, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS j
FROM (SELECT *, try_cast(try(decode(payload)) AS JSON) AS parsed FROM broker_messages)
"""


def text_field(name: str) -> str:
    return f"(CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN j ->> '$.{name}' END)"


def nullable_text_field(name: str) -> str:
    return f"(CASE WHEN json_type(j, '$.{name}') = 'NULL' THEN NULL ELSE coalesce({text_field(name)}, '') END)"


def integer_field(name: str) -> str:
    return f"coalesce(try_cast(trunc(try_cast(j ->> '$.{name}' AS DECIMAL(38, 15))) AS BIGINT), 0)"


def fraction_field(name: str) -> str:
    return f"coalesce(try_cast(regexp_extract(j ->> '$.{name}', '^[0-9eE.+ -]+$') AS DOUBLE), 0)"


def flag_field(name: str) -> str:
    return f"coalesce(lower(j ->> '$.{name}') IN ('true', '1'), false)"
