"""Personal data in texts: spans of email addresses, IP addresses, payment cards and phone numbers.

Strict patterns find what is certain. Beside them, wide generators propose candidates in
looser notation (``name (at) host (dot) org``, grouped digits without a +, ``10[.]0[.]0[.]1``)
or beside other digits (a card number before its expiry date), which may overlap, and boosted trees decide on them by format and context. The trees learn from the
corpus itself: candidates that a strict pattern of their kind confirms are the positive
class, and those that are known to be something else (dates, versions, table numbers) the
negative one. Loose notation is in neither, however common it is, and what sets the strict
notation apart is no feature. So a candidate is taken if it looks more like confirmed ones
than like those others. Each kind's threshold is calibrated for precision on the two classes.

Everything that touches a text is a column expression on its own row, without a shuffle.
Only counts of candidate features move, and those have a fixed number of combinations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfeeds.llm import boosted_trees

#: Kinds in the order in which their spans are listed.
KINDS = ("email", "ip", "card", "phone")

# Patterns never give back what a run has taken, so that long runs are read once. A match
# may start after a character that is not part of the run, or where the last match ended.
_LOCAL, _LABEL = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_IP_PARTS = rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$"
#: A text without this cannot match; that spares most texts the search for positions.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"(?:[0-9][\x20-]?+){15}+[0-9]", "phone": r"\+[0-9]"}

#: Wide generators, by the kind they propose, and what a text needs for them to propose anything.
#: A full stop with a space behind it only ends a sentence, not a label.
_AT, _DOT = r"(?:@|\(at\)|\[at\])", r"(?:\.|\x20\.\x20|\x20?+(?:\(dot\)|\[dot\])\x20?+)"
WIDE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}{{2,64}}+\x20?+{_AT}\x20?+{_LABEL}{{2,63}}+(?:{_DOT}{_LABEL}{{2,63}}+){{1,6}}+",
    "phone": r"(?<![0-9A-Za-z.-])\+?+(?:00)?+\(?+[0-9]{1,4}+(?:[\x20().-]{1,3}+[0-9]{2,5}+){2,5}+(?![0-9A-Za-z])",
}
WIDE["card"] = r"[0-9](?:[\x20-]?[0-9]){15,}+"
_POINT = r"(?:\.|\x20?+(?:\(\.\)|\[\.\]|\(dot\)|\[dot\])\x20?+)"
WIDE["ip"] = rf"(?<![0-9])[0-9]++(?:{_POINT}[0-9]++){{3,}}+"
WIDE_NEEDS = {
    "email": _AT,
    "phone": r"[0-9][\x20().-]{1,3}+[0-9]",
    "card": NEEDS["card"],
    "ip": rf"[0-9]{_POINT}[0-9]++{_POINT}[0-9]",
}
#: Kinds whose wide generator finds whole runs; every part of a run that matches one of these is proposed.
PARTS = {
    "card": tuple(rf"[0-9](?:[\x20-]?[0-9]){{{n - 1}}}" for n in range(16, 20)),
    "ip": (rf"{_PART}(?:{_POINT}{_PART}){{3}}",),
}
_MARK = "\u0001"
#: One number in this many passes the check digit of cards by chance.
CHANCE = 10
#: A row of numbers counts as holding no cards until this many more are valid than chance explains.
ROW_EVIDENCE = 10
#: Of the accepted candidates whose class is known, the share that must be confirmed ones.
PRECISION = {"email": 0.95, "phone": 0.95, "ip": 0.95, "card": 0.8}

_DAY, _MONTH, _YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:19|20)[0-9]{2}"
#: Notations that show that a candidate is something else.
OTHER = {
    # The last label of a host name is a word or in punycode: not so in prices and versions.
    "email": r"^(?!.*[^A-Za-z0-9-](?:[A-Za-z]{2,}|xn--[A-Za-z0-9-]+)$)",
    "phone": "|".join(
        (
            rf"^{_YEAR}([.\x20-]){_MONTH}\1{_DAY}(?![0-9])",
            rf"^(?:{_DAY}([.\x20-]){_MONTH}|{_MONTH}([.\x20-]){_DAY})[.\x20-]{_YEAR}(?![0-9])",
            rf"^{_YEAR}(?:[\x20-]{{1,3}}{_YEAR})+$",
            r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$",  # addresses and versions
            r"^[0-9]+\.[0-9]+(?:\x20+[0-9]+\.[0-9]+)+$",  # decimals in a row
            r"[0-9]\x20{2,}[0-9]",  # columns
        )
    ),
}

_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"
#: Characters before a match in which context counts.
_CONTEXT = 40
#: Matches added up together: appending to a list copies it, so lists are kept short and joined at the end.
_TOGETHER = 256


def _bound(value: Column, result) -> Column:
    """``result`` of a value that is computed once, however often the expression names it."""
    return F.transform(F.array(value), result)[0]


def _located(gaps: Column, values: Column, advance: bool = True) -> Column:
    """Spans of matches, in code points, end exclusive, from the texts before each match.

    ``before`` is the end of that text. With ``advance`` off, the next text starts where the
    match does, as for matches that overlap.
    """

    def add(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        before = F.substring(pair["gap"], F.lit(-_CONTEXT), F.lit(_CONTEXT))
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
        return F.struct(
            (end if advance else start).alias("end"), F.concat(state["found"], F.array(span)).alias("found")
        )

    def add_several(state: Column, part: Column) -> Column:
        start = F.struct(state["end"].alias("end"), F.array().cast(_FOUND).alias("found"))
        return _bound(
            F.aggregate(part, start, add),
            lambda s: F.struct(s["end"].alias("end"), F.concat(state["found"], F.array(s["found"])).alias("found")),
        )

    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    none = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{_FOUND}>").alias("found"))
    return _bound(
        pairs,
        lambda all_pairs: F.aggregate(
            F.transform(
                F.sequence(F.lit(0), F.floor(F.size(all_pairs) / _TOGETHER).cast("int")),
                lambda i: F.slice(all_pairs, i * _TOGETHER + 1, F.lit(_TOGETHER)),
            ),
            none,
            add_several,
            lambda state: F.flatten(state["found"]),
        ),
    )


def _spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern; the texts between them come from the same pattern."""
    return _located(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """The rule that a match of the strict pattern must also meet."""
    if kind == "ip":
        return value.rlike(_IP_PARTS)
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    """Valid matches of a strict pattern; a match that fails its rule is dropped, not retried."""
    found = F.filter(_spans(text, STRICT[kind]), lambda s: _valid(kind, s["value"]))
    return F.when(text.rlike(NEEDS[kind]), found).otherwise(F.array().cast(_FOUND))


def _parts(run: Column, kind: str) -> Column:
    """Parts of a run that end where its digits end. They may overlap.

    ``whole`` is true for what the strict pattern reads, ``others`` counts the run's groups of
    four digits and more outside the part: many of them make it a row of numbers.
    """

    def of_pattern(pattern: str) -> Column:
        # Empty matches in front of each part; the mark can't occur in a run.
        here = rf"(?<![0-9])(?=({pattern})(?![0-9]))"
        gaps = F.split(F.regexp_replace(run["value"], here, _MARK), _MARK, -1)
        return _located(gaps, F.regexp_extract_all(run["value"], F.lit(here), F.lit(1)), advance=False)

    def groups(value: Column) -> Column:
        return F.size(F.regexp_extract_all(value, F.lit("[0-9]{4,}"), F.lit(0)))

    def part(found: Column, in_run: Column) -> Column:
        return F.struct(
            (run["start"] + found["start"]).alias("start"),
            (run["start"] + found["end"]).alias("end"),
            found["value"].alias("value"),
            run["before"].alias("before"),
            ((found["start"] == 0) & ((F.lit(kind) == "ip") | (found["value"] == run["value"]))).alias("whole"),
            (in_run - groups(found["value"])).alias("others"),
        )

    found = F.concat(*(of_pattern(p) for p in PARTS[kind]))
    return _bound(groups(run["value"]), lambda in_run: F.transform(found, lambda f: part(f, in_run)))


def _proposed(text: Column, kind: str) -> Column:
    """Spans of the wide generator, with ``whole`` and ``others`` as in ``_parts``."""
    runs = _spans(text, WIDE[kind])
    if kind not in PARTS:
        return F.transform(runs, lambda s: s.withField("whole", F.lit(True)).withField("others", F.lit(0)))
    return F.flatten(F.transform(runs, lambda run: _parts(run, kind)))


#: Words before a candidate that speak for its kind.
_NEARBY = {
    "ip": r"(?i)\b(?:ip|address|host|server|client|from)\b",
    "card": r"(?i)\b(?:card|credit|debit|visa|mastercard|amex|payment|paid)\b",
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|address)\b",
    "phone": r"(?i)\b(?:tel|telephone|phone|call|mobile|cell|fax|contact)\b",
}

#: How many values each feature has: amount, groups, separators, context, long groups.
_VALUES = (6, 6, 3, 2, 2)


def _code(kind: str, span: Column) -> Column:
    """Format and context of a candidate, as one number in mixed radix."""
    value = span["value"]
    if kind == "email":
        letters = F.length(F.regexp_replace(value, "[^A-Za-z]", ""))
        amount = F.least(F.floor(letters / 8), F.lit(5))
        groups = F.size(F.split(value, r"\.|\(dot\)|\[dot\]", -1))
        separators = F.when(value.rlike(r"[A-Za-z]{2,}$"), 2).when(value.rlike("[A-Za-z]$"), 1).otherwise(0)
        long_groups = value.rlike("[0-9]{5,}")
    elif kind in PARTS:
        # A single group of digits is no row of numbers, whatever stands beside it.
        alone = ~value.rlike(r"[\x20-]")
        amount = F.when(alone | (F.lit(kind) == "ip"), 0).otherwise(F.least(span["others"], F.lit(5)))
        groups, separators, long_groups = F.lit(1), F.lit(0), alone
    else:
        digits = F.length(_digits(value))
        amount = F.greatest(F.lit(0), F.least(F.floor((digits - 6) / 2), F.lit(5)))
        groups = F.size(F.split(F.regexp_replace(value, r"^[+(]+", ""), r"[\x20().-]+", -1))
        separators = F.when(value.rlike(r"[()]"), 2).when(value.rlike(r"[\x20-]"), 1).otherwise(0)
        long_groups = value.rlike("[0-9]{5,}")
    parts = (
        amount,
        F.greatest(F.lit(0), F.least(groups - 1, F.lit(5))),
        separators,
        span["before"].rlike(_NEARBY[kind]).cast("int"),
        long_groups.cast("int"),
    )
    code = F.lit(0)
    for part, values in zip(parts, _VALUES):
        code = code * values + part
    return code.cast("int")


def _confirmed(kind: str, span: Column) -> Column:
    """Is the candidate in strict notation and valid?"""
    return span["whole"] & span["value"].rlike(f"^(?:{STRICT[kind]})$") & _valid(kind, span["value"])


def _refuted(kind: str, span: Column) -> Column:
    """Is the candidate known to be something else?"""
    value = span["value"]
    if kind == "ip":
        return span["before"].rlike(r"(?i)\b(?:v|ver|version|release|section|chapter|oid)[.:]?\x20?$")
    other = value.rlike(OTHER[kind])
    return other | ~_valid(kind, value) if kind == "phone" else other


def _known(kind: str, span: Column) -> Column:
    """True if a candidate is confirmed, false if it is known to be something else, else NULL.

    Of cards, the check digit alone decides; ``fit`` allows for chance.
    """
    if kind == "card":
        return _valid(kind, span["value"])
    return F.when(_confirmed(kind, span), True).when(_refuted(kind, span), False)


def _beyond_chance(counts: dict[int, list[float]]) -> dict[int, list[float]]:
    """Per feature code of cards, how many valid numbers are other numbers, and how many are cards.

    Rows of numbers, which the first feature tells, start with evidence against them.
    """
    amounts, *others = _VALUES
    rows = {amount * int(np.prod(others)) + rest: [0.0, 0.0] for amount in range(1, amounts) for rest in range(4)}
    result = {}
    for code, (invalid, valid) in (rows | counts).items():
        cards = max(valid - invalid / (CHANCE - 1) - ROW_EVIDENCE * (code in rows), 0.0)
        result[code] = [valid - cards + (code in rows), cards]
    return result


def _candidates(text: Column, kind: str) -> Column:
    """Proposed spans with their feature code and class.

    ``confirmed`` is true if a strict pattern confirms the candidate, false if it is known to
    be something else, and NULL if neither is known.
    """
    found = F.transform(
        _proposed(text, kind),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            _code(kind, s).alias("code"),
            _known(kind, s).alias("confirmed"),
        ),
    )
    none = F.array().cast("array<struct<start:int,end:int,code:int,confirmed:boolean>>")
    return F.when(text.rlike(WIDE_NEEDS[kind]), found).otherwise(none)


def fit(docs: DataFrame) -> dict[str, list[int]]:
    """For each kind with a wide generator, the feature codes that its trees accept.

    Learns from all candidates of known class in all texts. A kind with no confirmed candidate
    accepts nothing. The trees take a fixed number of inputs, so they are returned as the list of
    those they accept.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    proposed = F.concat(
        *(
            F.transform(_candidates(text, k), lambda c: F.struct(F.lit(k).alias("kind"), c["code"].alias("code"), c["confirmed"].alias("confirmed")))
            for k in WIDE
        )
    )
    known = docs.select(F.explode(proposed).alias("c")).where("c.confirmed is not null")
    counts = known.groupBy("c.kind", "c.code", "c.confirmed").count().collect()
    grid = np.stack(np.unravel_index(np.arange(int(np.prod(_VALUES))), _VALUES), axis=1).astype(float)
    accepted = {}
    for kind in WIDE:
        by_code: dict[int, list[float]] = {}
        for r in counts:
            if r["kind"] == kind:
                by_code.setdefault(r["code"], [0.0, 0.0])[r["confirmed"]] += r["count"]
        if kind == "card":
            by_code = _beyond_chance(by_code)
        rows = [(code, y, n) for code, classes in sorted(by_code.items()) for y, n in enumerate(classes) if n]
        codes = np.array([r[0] for r in rows], int)
        y, n = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows], float)
        if not y.any():
            accepted[kind] = []
            continue
        model = boosted_trees.fit(grid[codes], y, weight=n)
        order = np.argsort(-model.probability(grid[codes]), kind="stable")
        scores = model.probability(grid[codes])[order]
        precise = np.cumsum((n * y)[order]) / np.cumsum(n[order]) >= PRECISION[kind]
        last_of_score = np.append(scores[1:] != scores[:-1], True)
        fine = np.flatnonzero(precise & last_of_score)
        if not len(fine):
            accepted[kind] = []
            continue
        # Only known others set the limit: it is the best score that would let in too many.
        limit = max([0.5, *scores[fine[-1] + 1 :]])
        accepted[kind] = np.flatnonzero(model.probability(grid) > limit).tolist()
    return accepted


def _plain(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def _numbers(spans: Column) -> Column:
    """Each span as one number."""
    return F.transform(spans, lambda s: F.shiftleft(s["start"].cast("bigint"), 32) + s["end"])


def with_spans(docs: DataFrame, accepted: dict[str, list[int]]) -> DataFrame:
    """``docs`` with columns pii_base and pii_spans, maps from each kind to its spans in order.

    pii_base has the strict matches; pii_spans also the accepted candidates that touch no
    strict match of any kind. Spans are in code points, end exclusive. NULL and empty texts
    have none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = F.struct(*(_plain(strict_spans(text, k)).alias(k) for k in KINDS))
    found = docs.withColumn("pii_base", base)
    taken = F.concat(*(F.col(f"pii_base.{k}") for k in KINDS))

    def added(kind: str) -> Column:
        if not accepted.get(kind):
            return F.array().cast("array<struct<start:int,end:int>>")
        fits = F.filter(
            _candidates(text, kind), lambda c: c["code"].isin(accepted[kind]) & F.coalesce(c["confirmed"], F.lit(True))
        )
        # Most are strict matches themselves: as whole numbers, those are taken out at once.
        new = F.array_except(_numbers(fits), _numbers(F.col(f"pii_base.{kind}")))
        spans = F.transform(
            new,
            lambda n: F.struct(
                F.shiftright(n, 32).cast("int").alias("start"), n.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("end")
            ),
        )
        return _bound(
            taken,
            lambda t: F.filter(spans, lambda c: ~F.exists(t, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))),
        )

    every = F.struct(*(F.array_sort(F.concat(F.col(f"pii_base.{k}"), added(k))).alias(k) for k in KINDS))
    return found.withColumn("pii_spans", every)


def listed(spans: str) -> Column:
    """The spans as kind:start:end, comma-joined, by kind and then start."""
    return F.concat_ws(
        ",",
        *(
            F.transform(F.col(f"{spans}.{k}"), lambda s: F.concat(F.lit(f"{k}:"), s["start"], F.lit(":"), s["end"]))
            for k in KINDS
        ),
    )


#: Characters that ``redact`` works on at a time, so that it need not count from the start of a text.
_PIECE = 4096


def redact(docs: DataFrame, accepted: dict[str, list[int]]) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in [EMAIL].

    Overlapping spans become one, named for the first. A column n_chars is brought up to
    date where it exists; texts without personal data, NULL ones too, stay as they are.
    """
    # The row travels as one value, so that its columns can have any names.
    found = with_spans(docs.select(F.struct("*").alias("doc"), "text"), accepted)
    labelled = F.array_sort(
        F.concat(
            *(
                F.transform(F.col(f"pii_spans.{k}"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{k.upper()}]").alias("name")))
                for k in KINDS
            )
        )
    )

    def redacted(piece: Column, at: Column, spans: Column) -> Column:
        """A piece of the text that starts at ``at``, with the spans that reach into it replaced."""

        def replace(state: Column, span: Column) -> Column:
            before = F.substring(piece, state["end"] - at + 1, F.greatest(span["start"] - state["end"], F.lit(0)))
            name = F.when((span["start"] >= state["end"]) & (span["start"] >= at), span["name"]).otherwise("")
            return F.struct(
                F.greatest(state["end"], span["end"]).alias("end"), F.concat(state["text"], before, name).alias("text")
            )

        here = F.filter(spans, lambda s: (s["start"] < at + _PIECE) & (s["end"] > at))
        # A span that an earlier one overlaps has no name of its own, also when a piece begins between them.
        start = F.struct(at.alias("end"), F.lit("").alias("text"))
        return F.aggregate(
            here, start, replace, lambda s: F.concat(s["text"], F.substring(piece, s["end"] - at + 1, F.lit(_PIECE)))
        )

    pieces = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{_PIECE}}}"), F.lit(0))
    replaced = _bound(
        labelled,
        lambda spans: F.array_join(F.transform(pieces, lambda piece, i: redacted(piece, i * _PIECE, spans)), ""),
    )
    text = F.when(F.size(labelled) > 0, replaced).otherwise(F.col("text"))
    changed = found.select("doc", text.alias("text"), (F.size(labelled) > 0).alias("found"))
    columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("found"), length).otherwise(F.col("doc.n_chars"))
    return changed.select(*(columns.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))
