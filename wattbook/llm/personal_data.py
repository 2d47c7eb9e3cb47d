"""Personal data in texts: fixed formats, and candidates judged by boosted trees.

Patterns with exact checks find e-mail addresses, IP addresses, card and phone
numbers. Wider patterns propose everything that looks remotely like one of them; where
numbers stand side by side, each is proposed by itself.
Gradient-boosted trees learn by format and surroundings which candidates are personal
data too, and those above a calibrated threshold are added. They learn from checked finds,
also written in ways that the checks miss, and from numbers known to be harmless.
Candidates of which neither is known have no part in it, however common they are.

Texts are searched with built-in expressions within their row, so nothing is
shuffled; the trees are applied as one SQL expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In this order, spans that start together are listed. Quantifiers that never give back
# match the same here and can't exhaust the stack on very long runs.
EMAIL, IP, CARD, PHONE = KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    EMAIL: r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[\x20-]?[0-9]){11,}+",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Anything like an address, spelled-out ones included, and runs of numbers, of which every
# stretch of whole digit groups is a candidate.
WIDE = {
    "address":
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64}+(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]{2,64}+"
        r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{2,64}+){0,8}+",
    "run": r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){5,40}+",
}
# Digits of a candidate; no kind of number has more.
LEAST_DIGITS, MOST_DIGITS = 6, 19

# Most different texts whose candidates the trees learn from, those with the smallest hashes.
SAMPLE_TEXTS = 20_000
TREES = 10
DEPTH = 3
# The threshold lets through at most this share of the numbers known to be harmless.
FALSE_SHARE = 0.01

FEATURES = {
    "size": "length(c.value)",
    "digits": "length(regexp_replace(c.value, '[^0-9]', ''))",
    "letters": "length(regexp_replace(c.value, '[^A-Za-z]', ''))",
    "dots": "length(regexp_replace(c.value, '[^.]', ''))",
    "dashes": "length(regexp_replace(c.value, '[^-]', ''))",
    "spaces": "length(regexp_replace(c.value, '[^ ]', ''))",
    "brackets": "length(regexp_replace(c.value, '[^()]', ''))",
    "at_signs": "if(c.value rlike '@|[(\\\\[]at[)\\\\]]', 1, 0)",
    "checksum": "if(luhn_check(regexp_replace(c.value, '[^0-9]', '')), 1, 0)",
    "after_word": "if(c.before rlike '[A-Za-z0-9\"=]$', 1, 0)",
    "before_word": "if(c.after rlike '^[A-Za-z0-9\"]', 1, 0)",
    "named": "if(lower(c.before) rlike 'phone|tel|call|fax|mail|card|contact|address', 1, 0)",
}

# The kind of a candidate that is added.
KIND_OF = (
    "case when c.value rlike '[A-Za-z]' then 0 when c.value rlike '^[0-9]{1,3}([.][0-9]{1,3}){3}$' then 1"
    " when c.value not rlike '[+(]' and length(regexp_replace(c.value, '[^0-9]', '')) >= 12 then 2 else 3 end")


def find_spans(texts: DataFrame, patterns: dict[str, str], text_column: str) -> DataFrame:
    """``texts`` with an array column for each pattern: ``start`` and ``end`` in code
    points and the ``value`` of all its matches, leftmost first, without overlaps."""
    found = texts.withColumns({
        f"_found_{name}": F.regexp_extract_all(text_column, F.lit(pattern), F.lit(0))
        for name, pattern in patterns.items()})
    # What lies between the matches gives their places.
    between = found.withColumns({
        f"_between_{name}": F.when(F.size(f"_found_{name}") > 0,
                                   F.transform(F.split(text_column, pattern, -1), lambda x: F.length(x)))
        for name, pattern in patterns.items()})
    return between.withColumns({name: F.expr(f"""
        if(size(_found_{name}) = 0,
           cast(array() as array<struct<start: int, end: int, value: string>>),
           aggregate(_found_{name},
             struct(0 as at, cast(array() as array<struct<start: int, end: int, value: string>>) as spans),
             (acc, value) -> struct(
               acc.at + _between_{name}[size(acc.spans)] + length(value) as at,
               array_append(acc.spans, struct(
                 acc.at + _between_{name}[size(acc.spans)] as start,
                 acc.at + _between_{name}[size(acc.spans)] + length(value) as end,
                 value as value)) as spans),
             acc -> acc.spans))""") for name in patterns}).drop(
        *[f"_{part}_{name}" for name in patterns for part in ("found", "between")])


def _passes(kind: str, value: Column) -> Column:
    """The check that a match of ``kind`` must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == IP:
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                        & F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    if kind == CARD:
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == PHONE:
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _checked(kind: str) -> Column:
    """The spans of ``kind`` that pass, as ``start``, ``kind`` and ``end``."""
    return F.transform(
        F.filter(kind, lambda s: _passes(kind, s["value"])),
        lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                           s["end"].alias("end")))


def _number_candidates() -> str:
    """For each span of ``run``, an array of the stretches of digit groups that start in it.

    They overlap, and may end behind the run's own end, where only its length was limited.
    """
    reach = 3 * (MOST_DIGITS + 1)
    return f"""
        transform(transform(transform(run,
          s -> struct(s.start as start, length(s.value) as size, least(20, s.start) as lead,
                      substring(_text, greatest(1, s.start - 19),
                                least(20, s.start) + length(s.value) + {reach}) as near)),
          r -> struct(r.start as start, r.size as size, r.lead as lead, r.near as near, concat(' ', regexp_extract(substring(r.near, r.lead + 1),
                      '^[+(]?[0-9](?:[ ().-]{{0,2}}+[0-9])*+', 0), ' ') as digits)),
          r -> flatten(transform(
            filter(sequence(1, r.size), p -> substring(r.digits, p, 2) rlike '^[^0-9][0-9]'),
            p -> transform(
              filter(sequence(p, least(p + {reach}, length(r.digits) - 2)),
                     q -> substring(r.digits, q + 1, 2) rlike '^[0-9][^0-9]'
                          and length(translate(substring(r.digits, p + 1, q - p + 1), ' ().-', ''))
                              between {LEAST_DIGITS} and {MOST_DIGITS}),
              q -> transform(array(if(substring(r.digits, p, 1) in ('+', '('), p - 1, p)), o -> struct(
                r.start + o - 1 as start, r.start + q as end,
                substring(r.digits, o + 1, q - o + 1) as value,
                substring(r.near, greatest(1, r.lead + o - 20), least(20, r.lead + o - 1)) as before,
                substring(r.near, r.lead + q + 1, 1) as after))[0]))))"""


def _with_candidates(docs: DataFrame, text_column: str) -> DataFrame:
    """``docs`` with ``base``, the checked spans in order, and ``candidates``: an array for
    each place, whose candidates may overlap each other and checked spans.

    A candidate is ``known`` if a checked span covers it, ``touching`` if one overlaps it,
    and ``whole`` if it is one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = find_spans(docs.withColumn("_text", text), PATTERNS | WIDE, "_text")
    checked = [_checked(kind) for kind in KINDS]
    return found.withColumn("base", F.sort_array(F.concat(*checked))).drop(*KINDS).withColumn(
        "candidates", F.expr(f"""
            transform(
              concat(
                transform(address, s -> array(struct(
                  s.start as start, s.end as end, s.value as value,
                  substring(_text, greatest(1, s.start - 19), least(20, s.start)) as before,
                  substring(_text, s.end + 1, 1) as after))),
                {_number_candidates()}),
              place -> transform(place, s -> struct(
                s.start as start, s.end as end, s.value as value, s.before as before, s.after as after,
                exists(base, b -> b.start <= s.start and s.end <= b.end) as known,
                exists(base, b -> b.start < s.end and s.start < b.end) as touching,
                exists(base, b -> b.start = s.start and s.end = b.end) as whole)))""")).drop(*WIDE)


def _tree_sql(lines: list[str]) -> str:
    """One tree of a printed model as a SQL expression; takes its lines off the list."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return f"{float(line.split(':')[1])!r}D"
    feature, sign, cut = re.fullmatch(r"If \(feature (\d+) (<=|>) (\S+)\)", line).groups()
    then = _tree_sql(lines)
    lines.pop(0)
    name = list(FEATURES)[int(feature)]
    return f"if(f.{name} {sign} {float(cut)!r}D, {then}, {_tree_sql(lines)})"


@dataclass
class SpanJudge:
    """A SQL expression for the score of a candidate's features ``f``; above the
    threshold it is personal data."""

    score: str
    threshold: float


# Other ways to write a checked find: without the plus sign, without the country code, and
# spelled out. Each is also shown without the words before it.
REWRITTEN = r"""
    filter(array(
      c.value,
      if(c.value like '+%', substring(c.value, 2), null),
      if(c.value like '+%', nullif(regexp_replace(c.value, '^[+][0-9]{1,3}[ .-]?(?=[(0-9])', ''), c.value), null),
      if(c.value like '%@%', replace(replace(c.value, '@', ' (at) '), '.', ' (dot) '), null),
      if(c.value like '%@%', replace(c.value, '@', '[at]'), null)), v -> v is not null)"""
# Numbers that are no personal data: within a word, too short for a phone number, too long
# for one and without a card's checksum, or a date. Others may be.
HARMLESS = r"""
    not c.touching and c.value not rlike '[A-Za-z]' and (
      c.before rlike '[A-Za-z]$' or c.after rlike '^[A-Za-z]'
      or length(regexp_replace(c.value, '[^0-9]', '')) < 9
      or length(regexp_replace(c.value, '[^0-9]', '')) > 15
         and not luhn_check(regexp_replace(c.value, '[^0-9]', ''))
      or c.value rlike '^(19|20)[0-9]{2}([ .-])(0[1-9]|1[0-2])\\2([0-2][0-9]|3[01])( [0-9]{2}){0,3}$')"""
# The same digits as a plain number of 9 to 15 digits, such as an order may have.
PLAIN = r"""
    transform(array(regexp_replace(c.value, '[^0-9]', '')), d -> substring(repeat(d, 3), 1, 9 + c.start % 7))[0]"""


def _examples(found: DataFrame, *keep: str) -> DataFrame:
    """The candidates of known truth: ``label`` is 1 for personal data and 0 for harmless
    numbers, ``f`` has the features."""
    features = ", ".join(f"cast({sql} as double) as {name}" for name, sql in FEATURES.items())
    return (
        found.select(*keep, F.explode(F.flatten("candidates")).alias("c"))
        .selectExpr(*keep, f"""
            explode(case
              when c.whole then flatten(transform({REWRITTEN}, v -> array(
                struct(1D as label, v as value, c.before as before, c.after as after),
                struct(1D as label, v as value, ' ' as before, ' ' as after))))
              when {HARMLESS} then array(
                struct(0D as label, c.value as value, c.before as before, c.after as after),
                struct(0D as label, {PLAIN} as value, ' ' as before, ' ' as after)) end) as c""")
        # A plain number may happen to be a valid card number.
        .filter("c.label = 1 or length(regexp_replace(c.value, '[^0-9]', '')) < 12"
                " or not luhn_check(regexp_replace(c.value, '[^0-9]', ''))")
        .selectExpr(*keep, "c.label as label", f"struct({features}) as f")
    )


def fit_judge(docs: DataFrame, text_column: str = "text", sample: int = SAMPLE_TEXTS) -> SpanJudge:
    """Learn from the candidates of known truth in at most ``sample`` different texts what
    personal data looks like; all documents set the threshold. Without both kinds of
    candidates nothing will be added."""
    texts = docs.select(F.col(text_column).alias("_t")).filter(F.col("_t").rlike("[0-9@]|at[)\\]]"))
    hashed = texts.withColumn("_h", F.xxhash64("_t"))
    # Only hashes are compared across all texts.
    last = hashed.select("_h").distinct().orderBy("_h").limit(sample).agg(F.max("_h").alias("h")).first()["h"]
    chosen = hashed.filter(F.col("_h") <= F.lit(last)).distinct()
    rows = _examples(_with_candidates(chosen, "_t")).select("label", "f.*").persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return SpanJudge("0D", 1.0)
        assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(assembled)
    finally:
        rows.unpersist()
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        trees.append(f"{weight!r}D * {_tree_sql(tree.toDebugString.splitlines()[1:])}")
    score = " + ".join(trees)
    threshold = _examples(_with_candidates(texts, "_t")).filter("label = 0").selectExpr(
        f"percentile({score}, {1 - FALSE_SHARE}) as t").first()["t"]
    return SpanJudge(score, max(0.5, threshold or 0.0))


def find_personal_data(docs: DataFrame, judge: SpanJudge, text_column: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``, the former and those that ``judge``
    adds: arrays of ``start``, ``kind`` (a place in ``KINDS``) and ``end`` in code points,
    the end exclusive, in order.

    A null text is empty and has none. Rows and other columns stay as they are.
    """
    features = ", ".join(f"cast({sql} as double) as {name}" for name, sql in FEATURES.items())
    own = docs.select(F.struct("*").alias("_row"), F.col(text_column).alias("_source"))
    # Of candidates that overlap at one place, those clear of checked spans come first, then
    # the best, then the longest.
    judged = _with_candidates(own, "_source").withColumn("added", F.expr(f"""
        flatten(transform(candidates, place -> aggregate(
          sort_array(filter(
            transform(filter(place, c -> not c.known), c -> struct(
              c.touching as touching, -transform(array(struct({features})), f -> {judge.score})[0] as rank,
              c.start - c.end as size, c.start as start, {KIND_OF} as kind, c.end as end)),
            x -> -x.rank > {judge.threshold!r}D)),
          cast(array() as array<struct<start: int, kind: int, end: int>>),
          (kept, x) -> if(exists(kept, k -> k.start < x.end and x.start < k.end), kept,
                          array_append(kept, struct(x.start as start, x.kind as kind, x.end as end))))))"""))
    return judged.select("_row.*", F.col("base").alias("base_spans"),
                         F.sort_array(F.concat("base", "added")).alias("spans"))


def count_of(kind: str, spans: str) -> Column:
    """How many of an array of spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")


def spans_text(spans: str) -> Column:
    """An array of spans as ``kind:start:end``, joined by commas."""
    names = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> "
                  f"concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')")


def redact(docs: DataFrame, judge: SpanJudge, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``<email>``.

    Overlapping spans are replaced together. All columns stay; a null text stays null.
    """
    names = ", ".join(f"'<{kind}>'" for kind in KINDS)
    found = find_personal_data(
        docs.select(F.struct("*").alias("_doc"), F.col(text_column).alias("_body")), judge, "_body")
    clean = F.expr(f"""
        if(size(spans) = 0, _body, aggregate(
          spans, struct(0 as at, '' as text),
          (acc, s) -> struct(
            greatest(acc.at, s.end) as at,
            if(s.start < acc.at, acc.text,
               concat(acc.text, substring(_body, acc.at + 1, s.start - acc.at), array({names})[s.kind]))
              as text),
          acc -> concat(acc.text, substring(_body, acc.at + 1))))""")
    return found.withColumn("_clean", clean).select(*[
        F.col("_clean").alias(name) if name == text_column else F.col("_doc")[name].alias(name)
        for name in docs.columns])
