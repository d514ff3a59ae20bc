"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each ``<name>.sql`` file beside this module is a self-contained DuckDB query
over the raw tables registered as views under their own names
(``food_reviews``, ``products``, ``review_changes``).  The files are
independent re-statements of the job semantics, used by the tests to
check the Spark jobs row for row.

The files share a few fragments, filled in when a file is loaded:

``{ws}``         ASCII white space, the tokenizer's separator class
``{score_re}``   the lenient score pattern (group 1 is the integer part)
``{stopwords}``  Spark ML's default English stop-word list, asked of the
                 running session
``{labelled}``   CTEs ``canonical`` and ``labelled`` (one row per review)
``{normalized}`` CTEs ``tokenized`` and ``normalized`` over ``labelled``
"""

from __future__ import annotations

import glob
import os
import re

from sentimill.functions.text import default_stopwords

_HERE = os.path.dirname(os.path.abspath(__file__))

WS = "[ \\t\\n\\x0B\\f\\r]"
SCORE_RE = "^" + WS + "*([+-]?[0-9]+)(\\.[0-9]*)?" + WS + "*$"

LABELLED = """canonical AS (
  SELECT review_id, product_id, user_id, profile_name, helpful_yes, helpful_total,
         TRY_CAST(NULLIF(regexp_extract(score, '{score_re}', 1), '') AS INTEGER) AS score,
         review_time, summary, text, received_at
  FROM (SELECT DISTINCT * FROM food_reviews)
), labelled AS (
  SELECT *, CAST(CASE WHEN score >= 3 THEN 1 ELSE 0 END AS INTEGER) AS label FROM canonical
)"""

NORMALIZED = """tokenized AS (
  SELECT *, CASE WHEN s = '' THEN ['']
                 WHEN st = '' THEN CAST([] AS VARCHAR[])
                 ELSE regexp_split_to_array(st, '{ws}') END AS tokens
  FROM (SELECT *, regexp_replace(s, '{ws}+$', '') AS st
        FROM (SELECT *, lower(coalesce(text, '')) AS s FROM labelled))
), normalized AS (
  SELECT *, list_filter(tokens, lambda t: NOT list_contains({stopwords}, t)) AS filtered FROM tokenized
)"""


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def available() -> list[str]:
    """Names of the reference SQL files."""
    return sorted(os.path.splitext(os.path.basename(p))[0] for p in glob.glob(os.path.join(_HERE, "*.sql")))


def reference_sql(name: str) -> str:
    """The DuckDB SQL of the named job, fragments and other named queries filled in."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    text = re.sub(r"\{sql:(\w+)\}", lambda other: reference_sql(other[1]), text)
    text = text.replace("{labelled}", LABELLED).replace("{normalized}", NORMALIZED)
    return (
        text.replace("{score_re}", SCORE_RE)
        .replace("{ws}", WS)
        .replace("{stopwords}", _sql_list(default_stopwords()))
    )
