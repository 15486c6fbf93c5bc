"""Allow or block URLs using pattern rules indexed by their rarest literal token.

A token is a lowercased run of ASCII letters and digits. Each rule lists the tokens that a matching
URL must contain, and is indexed by the one that occurs in the fewest URLs. An equi-join on token
gives each URL a small set of candidate rules, and only those regexes are evaluated. The
implementation uses only built-in Spark functions.

Rules have the columns ``rule``, ``action``, ``priority``, ``regex`` and ``tokens``. Build them with
``site_rules`` and ``wildcard_rules``, and combine rule sets with ``unionByName``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.corpus import repeat_rows
from caseload.sources.scratch import materialize

# Maximum index size for a broadcast join. Larger indexes use a salted shuffle join.
BROADCAST_BYTES = 32 << 20
URLS_PER_TASK = 1_000_000

# Sentinel token added to every URL. It is the index key for rules with no complete literal token.
_ANY_URL = ""
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS = r"(?s)://([^/?#]*+)([^?#]*+)(.*+)"


def site_rules(sites: DataFrame) -> DataFrame:
    """Build site rules from rows of ``action``, ``host`` and ``path``.

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The rule
    name is the host plus the path, and longer names have higher priority. A null path is treated
    as empty; rows without a host are dropped.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"\A(?:[^/?#]*\.)?"),
        _escape_regex(host),
        F.lit(r"(?![^/?#])"),
        _escape_regex(path),
    )
    # The path is a prefix, so its trailing token may be only part of a token in the URL.
    complete_tokens = F.concat(host, F.regexp_replace(path, r"[A-Za-z0-9]+\z", ""))
    return sites.filter(host != "").select(
        F.concat(host, path).alias("rule"),
        "action",
        F.length(F.concat(host, path)).alias("priority"),
        regex.alias("regex"),
        _tokens(complete_tokens).alias("tokens"),
    )


def wildcard_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from rows of ``action`` and ``pattern``, with lower priority than any site rule.

    Patterns match case-insensitively anywhere after ``://``. ``*`` matches any text; each end of a
    pattern must fall on a token boundary unless it is a ``*``. Null or empty patterns are dropped.
    """
    # Atomic groups commit each literal to its first match, keeping matching linear in URL length.
    boundary = "(?:(?<![a-z0-9])|(?![a-z0-9]))"
    atomic_open = "(?>.*?"
    body = F.replace(
        _escape_regex(F.col("pattern")), F.lit(r"\*"), F.lit(f"){atomic_open}")
    )
    complete_tokens = F.regexp_replace("pattern", r"[A-Za-z0-9]*\*[A-Za-z0-9*]*", " ")
    return patterns.filter(F.col("pattern") != "").select(
        F.col("pattern").alias("rule"),
        "action",
        F.lit(0).alias("priority"),
        F.concat(
            F.lit(rf"(?is)\A{atomic_open}{boundary}"), body, F.lit(f"{boundary})")
        ).alias("regex"),
        _tokens(complete_tokens).alias("tokens"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each page's URL against the rules and return its verdict.

    The output columns are ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``priority`` and
    ``verdict``. The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is
    ASCII-lowercased; the path runs from there to ``?`` or ``#``. Both are empty if the URL is null
    or has no ``://``.

    The highest-priority matching rule applies. Ties prefer ``block`` over ``allow``, then the rule
    name that sorts last. If nothing matches, ``rule`` is null and the verdict is ``default``.

    Every input row produces one output row, including duplicate rows and null or duplicate IDs.
    Extra columns and rules with a null action are ignored. Empty input gives empty output.
    """
    pages = pages.select("page_id", F.col("url").cast("string"))
    host, path, suffix = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS, group)
        for group in (1, 2, 3)
    )
    host = _ascii_lower(host)
    targets = pages.withColumn("target", F.concat(host, path, suffix))
    url_tokens = targets.withColumn(
        "token", F.explode(F.array_append(_tokens(F.col("target")), _ANY_URL))
    )

    candidates = _join_rule_index(
        url_tokens, materialize(index_rules(rules, url_tokens))
    )
    is_sentinel = (F.col("token") == _ANY_URL) & F.col("regex").isNull()
    match = F.when(
        F.regexp_like("target", F.col("regex")), F.struct("priority", "action", "rule")
    )
    best_matches = candidates.groupBy("page_id", "url").agg(
        F.max(match).alias("winner"), F.count_if(is_sentinel).alias("copies")
    )
    return repeat_rows(best_matches, "copies").select(
        "page_id",
        "url",
        host.alias("host"),
        path.alias("path"),
        "winner.rule",
        "winner.priority",
        F.coalesce("winner.action", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest ``token``, with the number of ``urls`` containing that token.

    Rules that require a token found in no URL cannot match and are dropped. A sentinel entry with
    no rule joins to every URL, so an inner join preserves all URLs.
    """
    rule_cols = ["rule", "action", "priority", "regex"]
    rules = rules.dropna(subset=["action", "regex"]).select(*rule_cols, "tokens")
    rules = rules.unionByName(
        rules.sparkSession.range(1).select(), allowMissingColumns=True
    )
    rule_tokens = rules.select(*rule_cols, F.explode_outer("tokens").alias("token"))
    rule_tokens = rule_tokens.fillna({"token": _ANY_URL})
    url_counts = url_tokens.groupBy("token").agg(F.count("*").alias("urls"))
    rule_tokens = rule_tokens.join(url_counts, "token", "left").fillna({"urls": 0})
    index = rule_tokens.groupBy(*rule_cols).agg(
        F.min(F.struct("urls", "token")).alias("rarest")
    )
    return index.select(*rule_cols, "rarest.*").filter("urls > 0")


def _join_rule_index(url_tokens: DataFrame, index: DataFrame) -> DataFrame:
    entry_bytes = (
        F.octet_length(F.concat_ws("", "token", "rule", "action", "regex")) + 96
    )
    if (index.agg(F.sum(entry_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return url_tokens.join(F.broadcast(index), "token")

    # Common tokens such as "com" skew the join. Replicate their rules to one salt per million URLs.
    index = index.withColumn("salts", F.ceil(F.col("urls") / URLS_PER_TASK))
    hot_keys = materialize(
        index.filter("salts > 1").select("token", "salts").distinct()
    )
    salt = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("salts", F.lit(1)))
    salted = (
        url_tokens.join(hot_keys, "token", "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    replicated_index = repeat_rows(index, "salts").withColumnRenamed("copy", "salt")
    return salted.join(replicated_index, ["token", "salt"])


def _tokens(text: Column) -> Column:
    return F.array_distinct(
        F.array_remove(F.split(_ascii_lower(text), "[^a-z0-9]+"), "")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"(\p{Punct})", r"\\$1")
