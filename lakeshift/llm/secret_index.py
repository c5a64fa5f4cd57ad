"""Secret scan over whole texts, with a trigram inverted index that picks the texts each rule must read.

Every rule is a regular expression. From its parse tree follows a Boolean query over trigrams: sets
of which one must be wholly present in any text that matches. The index holds a posting (trigram,
text) for each trigram that some rule asks for. Intersecting postings gives each rule's candidates,
and the rule's expression then verifies them. A rule without mandatory trigrams reads every text.

A null text is an empty one. Spans count code points, with the end exclusive. Everything is made of
Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.runtime import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the group that must have at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
_MOST = 64


def _spellings(tree: object) -> set[str] | None:
    """All strings that this part of a pattern matches, in lower case, or None if they are many."""
    found = {""}
    for op, value in tree:
        if op is ops.LITERAL:
            options = {chr(value).lower()}
        elif op is ops.SUBPATTERN:
            options = _spellings(value[3])
        elif op is ops.BRANCH:
            parts = [_spellings(branch) for branch in value[1]]
            options = None if None in parts else set().union(*parts)
        elif op is ops.MAX_REPEAT and value[1] == 1:
            options = _spellings(value[2])
            options = None if options is None else options | {""} if value[0] == 0 else options
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            options = {chr(code).lower() for _, code in value}
        else:
            return None
        if options is None or len(found) * len(options) > _MOST:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Conditions that every match meets: of each, at least one set of trigrams is wholly in the text."""
    conditions, run = [], {""}

    def close() -> None:
        options = [frozenset(text[k : k + 3] for k in range(len(text) - 2)) for text in run]
        if all(options):
            conditions.append(sorted(set(options), key=sorted))

    for item in parser.parse(pattern):
        options = _spellings([item])
        if options is None or len(run) * len(options) > _MOST:
            close()
            run = {""}
            if item[0] is ops.SUBPATTERN:
                conditions.extend(trigram_query_of(item[1][3]))
        else:
            run = {a + b for a in run for b in options}
    close()
    return conditions


def trigram_query_of(tree: object) -> list[list[frozenset[str]]]:
    """Conditions of a group that has too many spellings: those of its literal parts that stand alone."""
    found = []
    for item in tree:
        options = _spellings([item])
        sets = [frozenset(text[k : k + 3] for k in range(len(text) - 2)) for text in options or [""]]
        if all(sets):
            found.append(sorted(set(sets), key=sorted))
    return found


def with_spans(texts: DataFrame, rules: tuple[Rule, ...], reads: list[Column], block: int = 128) -> DataFrame:
    """Add a column spans_N for each rule: its leftmost non-overlapping matches of sufficient length in the texts it reads.

    The text between matches, and the matches, have lengths whose running sums are the matches'
    places. Running sums go block by block, so that texts with very many matches stay cheap. Each
    step is a column of its own, computed once.
    """

    def step(frame: DataFrame, name: str, make: Callable[..., Column], *inputs: str) -> DataFrame:
        return frame.withColumns({f"{name}_{n}": make(rule, *[F.col(f"{column}_{n}") for column in inputs]) for n, rule in enumerate(rules)})

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, b: a + b)

    def lengths(group: int, rule: Rule) -> Column:
        return F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(group)), F.length)

    texts = texts.withColumns({f"reads_{n}": read & F.col("text").rlike(rule.pattern) for n, (rule, read) in enumerate(zip(rules, reads))})
    texts = step(texts, "sizes", lambda rule, reads: F.when(reads, lengths(0, rule)), "reads")
    texts = step(texts, "groups", lambda rule, reads: F.when(reads, lengths(rule.group, rule)), "reads")
    texts = step(texts, "gaps", lambda rule, reads: F.when(reads, F.transform(F.split("text", rule.pattern, -1), F.length)), "reads")
    texts = step(texts, "steps", lambda _, sizes, gaps: F.transform(sizes, lambda _, k: F.get(gaps, k) + F.coalesce(F.get(sizes, k - 1), F.lit(0))), "sizes", "gaps")
    texts = step(texts, "blocks", lambda _, steps: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / block).cast("int")), lambda b: F.slice(steps, b * block + 1, block)), "steps")
    texts = step(texts, "totals", lambda _, blocks: F.transform(blocks, total), "blocks")
    texts = step(texts, "bases", lambda _, totals: F.transform(totals, lambda _, b: total(F.slice(totals, 1, b))), "totals")
    texts = step(texts, "starts", lambda _, blocks, bases: F.flatten(F.transform(
        blocks, lambda part, b: F.transform(part, lambda _, k: F.get(bases, b) + total(F.slice(part, 1, k + 1))))), "blocks", "bases")
    orders = {rule: n for n, rule in enumerate(rules)}
    return step(texts, "spans", lambda rule, starts, sizes, groups: F.filter(F.transform(starts, lambda start, k: F.struct(
        start.alias("start"), F.lit(orders[rule]).alias("rule"), (start + F.get(sizes, k)).alias("end"), F.lit(rule.kind).alias("kind"),
        F.get(groups, k).alias("length"))), lambda span: span["length"] >= rule.min_length), "starts", "sizes", "groups")


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each `row_key` whose text may match, the numbers of the rules that must read it, by intersecting postings."""
    terms = [(number, condition, option, trigram, len(trigrams)) for number, rule in enumerate(rules)
             for condition, options in enumerate(trigram_query(rule.pattern)) for option, trigrams in enumerate(options) for trigram in trigrams]
    spark = texts.sparkSession
    asked = spark.createDataFrame(terms, "rule int, condition int, option int, trigram string, needed int")
    escaped = "|".join(sorted({"".join(f"\\x{ord(c):02x}" for c in term[3]) for term in terms}))
    present = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(f"(?=({escaped}))"), F.lit(1)))
    postings = texts.select("row_key", F.explode(present).alias("trigram"))
    met = (postings.join(F.broadcast(asked), "trigram").groupBy("row_key", "rule", "condition", "option", "needed")
           .agg(F.count_distinct("trigram").alias("found")).where("found = needed"))
    conditions = spark.createDataFrame([(n, len(trigram_query(rule.pattern))) for n, rule in enumerate(rules)], "rule int, conditions int")
    return (met.groupBy("row_key", "rule").agg(F.count_distinct("condition").alias("met")).join(F.broadcast(conditions), "rule")
            .where("met = conditions").groupBy("row_key").agg(F.collect_set("rule").alias("rules")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Return `doc_id` and `spans`, an array of structs (start, rule, end, kind) ordered by start and then rule, for every row."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row_key"))
    picked = texts.join(candidates(texts, rules).hint("shuffle_hash"), "row_key", "left")
    none = F.array().cast("array<struct<start:int,rule:int,end:int,kind:string,length:int>>")
    reads = [F.coalesce(F.array_contains("rules", n), F.lit(False)) if trigram_query(rule.pattern) else F.lit(True) for n, rule in enumerate(rules)]
    found = [F.coalesce(f"spans_{n}", none) for n in range(len(rules))]
    return with_spans(picked, rules, reads).select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the number of secrets of each base kind, a digest of their spans, and all spans."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(rule: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rule"] == rule)).cast("bigint")

    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[number(k).alias(f"n_{rule.kind}") for k, rule in enumerate(BASE_RULES)],
                        F.sha2(joined(F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
