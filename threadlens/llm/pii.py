"""Personal data: strict patterns, and boosted trees over looser candidates.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Looser generators propose further spans, with other separators or
spelled-out signs. Gradient-boosted trees score them by format and context.
They learn from what the strict patterns confirm, rewritten in its own context
as people write it to be brief or to hide it, against the corpus's other
candidates. The trees become one SQL expression, so the whole search stays a
projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.sources.stored import stored
from threadlens.llm.text import documents

KINDS = ("email", "ip", "card", "phone")
RECALL = 0.95  # of the rewritten data that a threshold must keep
LEAST_LEAF = 20  # examples in a leaf, so that a few unconfirmed data among the candidates make none
LEAST_REWRITTEN = 100  # rewritten ones that the trees and the threshold must rest on

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Pattern:
    """``needs`` is a cheap test that every text with a match passes; ``valid`` judges a match ``m``."""

    regex: str
    needs: str
    valid: str = "true"


# Possessive repeats never step back, which these patterns don't need, so that
# long runs take linear time. A match starts where a run starts, or the match
# before it ended.
STRICT = {
    "email": Pattern(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "contains({t}, '@')"),
    "ip": Pattern(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"{t} rlike '[0-9]\\.[0-9]'",
                  rf"m rlike '^{_BYTE}(?:\\.{_BYTE}){{3}}$'"),
    # 12 to 19 digits, and no further one that would belong to the same run.
    "card": Pattern(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", "{t} rlike '[0-9][ -]?[0-9]'",
                    "luhn_check(translate(m, ' -', ''))"),
    "phone": Pattern(r"\+[0-9][ ().0-9-]+[0-9]", "contains({t}, '+')",
                     "length(regexp_replace(m, '[^0-9]', '')) BETWEEN 9 AND 15"),
}
LOOSE = {
    "written": Pattern(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?[\[(](?i:dot)[\])] ?[A-Za-z0-9._%+-]++){0,5}+"
                       r"(?: ?(?:@|[\[(](?i:at)[\])]) ?| at (?=[A-Za-z0-9-]++ dot ))[A-Za-z0-9-]++"
                       r"(?:(?:\.| \. | dot | ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++",
                       "{t} rlike '@|[(\\\\[][Aa][Tt][)\\\\]]| dot '"),
    "number": Pattern(r"(?<![0-9])[+(]?[0-9](?:[ ()./ -]{0,2}[0-9]){6,}+", "{t} rlike '[0-9]'"),
}
# Other ways to write what a strict pattern has confirmed, by kind.
_DIGITS = "regexp_replace(m, '[^0-9]', '')"
REWRITTEN = {
    "email": ("replace(replace(m, '@', ' [at] '), '.', ' [dot] ')", "replace(replace(m, '@', '(at)'), '.', '(dot)')",
              "replace(m, '@', ' [at] ')", "replace(m, '@', ' @ ')",
              "concat(split_part(m, '@', 1), ' [at] ', replace(split_part(m, '@', 2), '.', ' dot '))",
              "concat(split_part(m, '@', 1), ' at ', replace(split_part(m, '@', 2), '.', ' dot '))",
              # Names without digits, should the corpus's addresses have some.
              "replace(replace(regexp_replace(m, '[0-9]', ''), '@', ' [at] '), '.', ' [dot] ')",
              "replace(replace(regexp_replace(m, '[.]?[0-9]', ''), '@', ' [at] '), '.', ' dot ')"),
    "card": (f"regexp_replace({_DIGITS}, '([0-9]{{4}})(?=[0-9])', '$1.')", f"regexp_replace({_DIGITS}, '([0-9]{{4}})(?=[0-9])', '$1  ')"),
    "phone": ("substring(m, 2)", _DIGITS, "regexp_replace(substring(m, 2), '[^0-9]+', '-')",
              "regexp_replace(substring(m, 2), '[^0-9]+', '.')", "regexp_replace(substring(m, 2), '[^0-9]+', ' ')",
              "regexp_replace(m, '^[+][0-9]{1,3}[ .-]+', '')",
              # Longer country codes.
              "regexp_replace(m, '^[+][0-9]{1,3}', '44')", "regexp_replace(regexp_replace(m, '^[+][0-9]{1,3}', '353'), '[^0-9]+', ' ')"),
}
FEATURES = {
    "digits": "length(regexp_replace(m, '[^0-9]', ''))",
    "others": "length(regexp_replace(m, '[0-9A-Za-z]', ''))",
    "letters": "length(regexp_replace(m, '[^A-Za-z]', ''))",
    "groups": "size(split(m, '[^0-9A-Za-z]+'))",
    "dots": "length(m) - length(replace(m, '.', ''))",
    "spaces": "length(m) - length(replace(m, ' ', ''))",
    "plus": "int(startswith(m, '+'))",
    "at": "int(contains(m, '@'))",
    "after_letter": "int(right(gap, 1) rlike '[A-Za-z0-9]')",
    "after_quote": "int(right(gap, 1) rlike '[\"=#/]')",
    "announced": "int(lower(right(gap, 20)) rlike 'mail|phone|tel|call|fax|mobil|card|visa|ip|address')",
}


def _literal(text: str) -> str:
    return "r'" + text + "'"


def _spans(column: str, kind: str, pattern: Pattern, more: str = "") -> str:
    """SQL for an array of (start, kind, end, m, gap): the matches with their places in code points.

    Matches and the gaps between them alternate, so their lengths add up to
    the places. ``gap`` is the text before a match.
    """
    regex = _literal(pattern.regex)
    found = f"arrays_zip(regexp_extract_all({column}, {regex}, 0), split({column}, {regex}, -1))"
    return f"""filter(CASE WHEN {pattern.needs.format(t=column)} THEN aggregate({found},
            named_struct('at', 0, 'out', CAST(array() AS array<struct<start: int, kind: int, end: int, m: string, gap: string>>)),
            (a, x) -> CASE WHEN x['0'] IS NULL THEN a ELSE named_struct(
                'at', a.at + length(x['1']) + length(x['0']),
                'out', array_append(a.out, named_struct('start', a.at + length(x['1']), 'kind', {kind},
                    'end', a.at + length(x['1']) + length(x['0']), 'm', x['0'], 'gap', right(x['1'], 20)))) END,
            a -> a.out) ELSE array() END, x -> {more or 'true'})"""


def strict_spans(docs: DataFrame, text: str) -> DataFrame:
    """Add ``base``, the spans that the strict patterns confirm, by start and kind."""
    return (docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
            .withColumn("base", F.expr(f"transform(array_sort({_confirmed()}), "
                                       "x -> named_struct('start', x.start, 'kind', x.kind, 'end', x.end))")))


def _confirmed() -> str:
    return "concat(" + ", ".join(_spans("_text", str(k), STRICT[kind], _of(STRICT[kind].valid, "x"))
                                 for k, kind in enumerate(KINDS)) + ")"


def _of(expression: str, row: str) -> str:
    """An expression over ``m`` and ``gap``, with these taken from a struct."""
    return re.sub(r"(?<![\w'.])(m|gap)(?![\w'])", rf"{row}.\1", expression)


def candidates(docs: DataFrame) -> DataFrame:
    """Add ``loose``, the looser generators' spans that no strict span touches."""
    found = [_spans("_text", "0", LOOSE["written"]), _spans("_text", _number_kind("x['0']"), LOOSE["number"], "x.kind IS NOT NULL")]
    return docs.withColumn("loose", F.expr(f"concat({', '.join(found)})"))


def _number_kind(number: str) -> str:
    """A number is a card or a phone by its digits, or neither (null); the strict patterns find all addresses."""
    digits = f"regexp_replace({number}, '[^0-9]', '')"
    return (f"CASE WHEN {number} rlike '^[0-9]+([.][0-9]+){{3}}$' AND length({digits}) <= 12 AND NOT {number} rlike '[0-9]{{4}}' THEN NULL "
            f"WHEN length({digits}) BETWEEN 14 AND 19 AND luhn_check({digits}) THEN 2 WHEN length({digits}) <= 15 THEN 3 END")


@dataclass(frozen=True)
class Model:
    """A SQL expression over ``m`` and ``gap`` for a candidate's score, and the score it needs."""

    score: str
    threshold: float


def _as_sql(model: GBTClassificationModel, names: list[str]) -> str:
    """The trees as nested CASE expressions."""
    def node(n) -> str:
        if n.subtreeDepth() == 0:
            return f"{n.prediction()!r}D"
        split = n.split()
        return (f"CASE WHEN {names[split.featureIndex()]} <= {split.threshold()!r}D "
                f"THEN {node(n.leftChild())} ELSE {node(n.rightChild())} END")

    return " + ".join(f"{w!r}D * ({node(t._java_obj.rootNode())})" for t, w in zip(model.trees, model.treeWeights))


def _examples(docs: DataFrame, text: str) -> DataFrame:
    """(label, m, gap): confirmed data rewritten, label 1, and candidates that none confirms, label 0."""
    found = candidates(strict_spans(docs.select(text), text)).selectExpr(f"""inline(concat(
        transform({_confirmed()}, x -> named_struct('kind', x.kind, 'm', x.m, 'gap', x.gap)),
        transform(filter(loose, x -> NOT exists(base, b -> b.start < x.end AND b.end > x.start)),
            x -> named_struct('kind', -1, 'm', x.m, 'gap', x.gap))))""")
    forms = " ".join(f"WHEN {KINDS.index(kind)} THEN array({', '.join(ways)})" for kind, ways in REWRITTEN.items())
    whole = " OR ".join(f"regexp_extract(m, {_literal(p.regex)}, 0) = m" for p in LOOSE.values())
    return (found.selectExpr("int(kind >= 0) AS label", "gap",
                             f"explode(CASE kind WHEN -1 THEN array(m) {forms} ELSE array() END) AS m")
            .where(f"label = 0 OR {whole}"))


def train(docs: DataFrame, text: str = "text", recall: float = RECALL) -> Model | None:
    """Learn what personal data looks like in other forms than the strict ones.

    The candidates of all documents train the trees, and all of them set the
    threshold. Examples with the same features are counted, not listed.
    Candidates that no strict pattern confirms may be personal data too, so
    they can't tell how precise a threshold is. It lies halfway between 0,
    where either label is as likely, and the score that ``recall`` of the
    rewritten data reach, as forms that were not among them score a little
    lower. None if the documents have too few examples of either label.
    """
    names = list(FEATURES)
    rows = stored(_examples(docs, text).selectExpr("label", *(f"double({e}) AS {n}" for n, e in FEATURES.items()))
                  .groupBy("label", *names).agg(F.count("*").cast("double").alias("n")), "candidates")
    sizes = {size["label"]: size["n"] for size in rows.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if sizes.get(0, 0) < LEAST_LEAF or sizes.get(1, 0) < LEAST_REWRITTEN:
        return None
    ready = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    # With so many bins, each value of a feature may split it.
    fitted = GBTClassifier(labelCol="label", weightCol="n", maxIter=6, maxDepth=3, maxBins=1024, seed=3,
                           minWeightFractionPerNode=min(0.49, LEAST_LEAF / sum(sizes.values()))).fit(ready)
    # By score, rounded, as the trees give few different ones.
    steps = (rows.where("label = 1").selectExpr(f"round({_as_sql(fitted, names)}, 3) AS score", "n").groupBy("score")
             .agg(F.sum("n").alias("n")).orderBy(F.desc("score")).collect())
    kept, threshold = 0, 0.0
    for step in steps:
        kept += step["n"]
        if kept >= recall * sizes[1]:
            threshold = max(0.0, step["score"]) / 2
            break
    return Model(_as_sql(fitted, [f"({e})" for e in FEATURES.values()]), threshold)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base`` and ``spans``: arrays of (start, kind, end), kind being a place in KINDS.

    ``base`` has what the strict patterns find, ``spans`` also the
    candidates that the trees accept and no strict span touches. Places are
    code points, ends exclusive. Null and empty texts have none; rows stand
    alone, so repeats are alike. Other columns pass through.
    """
    model = train(docs, text)
    found = strict_spans(docs.drop("base", "spans"), text)
    if model is None:
        return found.withColumn("spans", F.col("base")).drop("_text")
    accepted = (f"filter(loose, x -> NOT exists(base, b -> b.start < x.end AND b.end > x.start) "
                f"AND round({_of(model.score, 'x')}, 3) >= {model.threshold}D)")
    return (candidates(found)
            .withColumn("spans", F.expr(f"array_sort(concat(base, transform({accepted}, "
                                        "x -> named_struct('start', x.start, 'kind', x.kind, 'end', x.end))))"))
            .drop("_text", "loose"))


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Put the kind, in brackets, in place of each span; spans that overlap become one."""
    names = ", ".join(f"'[{k.upper()}]'" for k in KINDS)
    return found.withColumn(text, F.expr(f"""CASE WHEN size(spans) = 0 THEN `{text}` ELSE aggregate(spans,
        named_struct('at', 0, 'out', ''),
        (a, x) -> CASE WHEN x.start < a.at THEN named_struct('at', greatest(a.at, x.end), 'out', a.out)
            ELSE named_struct('at', x.end, 'out', concat(a.out, substring(`{text}`, a.at + 1, x.start - a.at),
                element_at(array({names}), x.kind + 1))) END,
        a -> concat(a.out, substring(`{text}`, a.at + 1))) END""")).drop("base", "spans")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places."""
    found = find_personal_data(documents(spark, root).select("doc_id", "text"))
    kinds = ", ".join(f"'{k}'" for k in KINDS)
    listed = "array_join(transform({}, x -> concat_ws(':', element_at(array(" + kinds + "), x.kind + 1), x.start, x.end)), ',')"
    return found.selectExpr(
        "doc_id", *(f"bigint(size(filter(base, x -> x.kind = {k}))) AS n_{kind}" for k, kind in enumerate(KINDS)),
        f"sha2({listed.format('base')}, 256) AS base_sha256", f"{listed.format('spans')} AS spans")
