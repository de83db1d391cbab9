"""License scan with ordered signature rules, in built-in functions only.

A text without any word that license references contain is done after one
pass. Otherwise the rules with a keyword that occurs in it are applied, and each
match becomes a detection with its span. Detections that lie within another of
the same or a higher priority are suppressed, so that "GNU Lesser General
Public License" isn't the GPL as well. Everything happens within the row: no
shuffle and no Python on executors.

Null and empty texts have no words, no labels and score 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuekit.llm.columns import packed, unpacked
from venuekit.llm.license_rules import FORMS, PREFILTER, signature_rules

#: Words of lower-cased text: digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that always count: label and words, the last of which is "license".
PHRASES = {"mit": ("mit",), "apache": ("apache",), "gpl": ("general", "public")}


def phrase_starts(words: str, ends: str) -> Column:
    """(start, label) of every phrase; ``ends`` has the places of "license"."""
    found = []
    for label, before in PHRASES.items():
        size = len(before)
        same = " and ".join(f"get({words}, i - {size - k}) <=> '{w}'" for k, w in enumerate(before))
        found.append(f"transform(filter({ends}, i -> {same}), i -> struct(i - {size} as start, '{label}' as label))")
    return F.expr(f"concat({', '.join(found)})")


def detections(value: str) -> tuple[Column, Column]:
    """The rules to apply, to be kept as column ``active``, and (first, neg_last, priority, label, confidence) of every rule's matches in
    the lower-cased text ``value``, by place, longest first. Spark gives a
    pattern's matches and what lies between them; their lengths add up to the
    spans."""
    rules = F.array(*(
        F.struct(F.array(*map(F.lit, r.keywords)).alias("keywords"), F.lit(r.pattern).alias("pattern"),
                 F.lit(r.priority).alias("priority"), F.lit(r.label).alias("label"),
                 F.lit(r.confidence).alias("confidence"))
        for r in signature_rules()))
    active = F.filter(rules, lambda r: F.exists(r["keywords"], lambda k: F.contains(F.col(value), k)))
    spans = F.expr(f"""
        transform(active, r -> aggregate(
            zip_with(split({value}, r.pattern, -1), regexp_extract_all({value}, r.pattern, 0),
                (gap, hit) -> struct(gap as gaps, hit as hits)),
            struct(0 as at, cast(array() as array<struct<first:int,neg_last:int>>) as spans),
            (a, x) -> struct(
                a.at + char_length(x.gaps) + coalesce(char_length(x.hits), 0) as at,
                if(x.hits is null, a.spans, concat(a.spans, array(struct(
                    a.at + char_length(x.gaps) as first,
                    -(a.at + char_length(x.gaps) + char_length(x.hits)) as neg_last)))) as spans),
            a -> transform(a.spans, s -> struct(s.first, s.neg_last, r.priority, r.label, r.confidence))))
    """)
    return active, F.sort_array(F.flatten(spans))


def unsuppressed(found: str) -> Column:
    """Detections not contained in another of the same or a higher priority.
    In their order, a detection is contained in an earlier one exactly if that
    one ends no sooner; ``ends`` keeps the furthest end by priority."""
    none = f"array_repeat(-1, {len(FORMS)})"
    return F.expr(f"""
        aggregate({found}, struct({none} as ends, filter({found}, x -> false) as kept), (a, x) -> struct(
            transform(a.ends, (e, p) -> if(p >= x.priority, greatest(e, -x.neg_last), e)) as ends,
            if(get(a.ends, x.priority) >= -x.neg_last, a.kept, concat(a.kept, array(x))) as kept), a -> a.kept)
    """)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` plus, in place of columns of those names:
    n_words; n_base, first_word and last_word (places of ``PHRASES``, in words
    from 0); base_labels and labels (sorted, comma-joined); score (confidence of
    the strongest detection) and detections (spans, labels and confidences)."""
    active, found = detections("value")
    names = lambda rows: F.array_distinct(F.transform(rows, lambda x: x["label"]))
    scanned = (
        packed(docs, F.lower(F.coalesce(F.col(text), F.lit(""))))
        .withColumn("n_words", F.regexp_count("value", F.lit(WORD)).cast("long"))
        .withColumn("value", F.when(F.col("value").rlike(PREFILTER), F.col("value")))
        .withColumn("words", F.when(F.contains("value", F.lit("license")),
                                    F.regexp_extract_all("value", F.lit(WORD), F.lit(0))))
        .withColumn("ends", F.expr("filter(transform(words, (w, i) -> if(w = 'license', i, null)), i -> i is not null)"))
        .withColumn("base", F.coalesce(phrase_starts("words", "ends"),
                                       F.expr("cast(array() as array<struct<start:int,label:string>>)")))
        .withColumn("active", active)
        .withColumn("found", found)
        .withColumn("detections", F.coalesce(unsuppressed("found"), F.expr("filter(found, x -> false)")))
    )
    starts = F.transform("base", lambda x: x["start"].cast("long"))
    measured = (
        scanned.withColumn("n_base", F.size("base").cast("long"))
        .withColumn("first_word", F.array_min(starts)).withColumn("last_word", F.array_max(starts))
        .withColumn("base_labels", F.array_join(F.sort_array(names(F.col("base"))), ","))
        .withColumn("labels", F.array_join(F.sort_array(F.array_union(
            names(F.col("base")), F.coalesce(names(F.col("detections")), F.array().cast("array<string>")))), ","))
        .withColumn("score", F.coalesce(
            F.array_max(F.transform("detections", lambda x: x["confidence"])),
            F.when(F.size("base") > 0, 0.5).otherwise(0.0)).cast("double"))
    )
    return unpacked(measured, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections")
