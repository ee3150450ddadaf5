"""Find personal data, and the words around it that give it away.

Addresses and numbers are found by their form. Other words of a text may reveal
them as well: the corpus tells how much a word says about an address or number
by how many texts hold both (pointwise mutual information), as a share of all
there is to know about it. Words beyond one threshold are generalised, beyond a
higher one removed, wherever they stand in the text. All of it is DataFrame
operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.scratch import checkpointed

#: Kind, a quick test for texts that may hold it, and its form. The forms consume what they have matched, so that none is tried again at each letter of a long run.
FORMS = [
    ("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9]){11,}+"),
    ("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
]
KINDS = [kind for kind, _, _ in FORMS]
IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"
WORD = r"\p{L}++"
#: Texts that must hold both a word and an address or number before the corpus says anything about the two.
LEAST_TEXTS = 3
GENERALISE, REMOVE = 0.8, 0.95
#: Revealing words are sent to every task up to this number; beyond it they are joined by a shuffle.
SENT_TO_ALL = 200_000
#: Code points of a text that are masked in one go.
PART = 16_384
#: What personal data and revealing words are replaced with.
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "general": "[WORD]", "term": ""}
KEY = ["text_hash", "size"]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def located(text: Column, pattern: str) -> Column:
    """All matches, leftmost first: an array of start, stop (code points) and value."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    pieces = F.transform(F.filter(found, lambda m: m["value"].isNotNull()), lambda m: F.struct(F.length(m["gap"]).alias("gap"), m["value"].alias("value")))
    return _once(pieces, _placed)


def _placed(pieces: Column) -> Column:
    """Add up lengths within runs of matches, then over the runs: no match copies the array of all those before it."""
    match = "struct<start:int,stop:int,value:string>"
    width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(pieces))).cast("int"))
    runs = F.transform(F.sequence(F.lit(0), F.size(pieces), width), lambda first: F.aggregate(
        F.slice(pieces, first + 1, width), F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{match}>").alias("found")),
        lambda state, piece: F.struct(
            (state["at"] + piece["gap"] + F.length(piece["value"])).alias("at"),
            F.concat(state["found"], F.array(_match(state["at"] + piece["gap"], state["at"] + piece["gap"] + F.length(piece["value"]), piece["value"]))).alias("found"))))
    return F.aggregate(
        runs, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{match}>>").alias("found")),
        lambda state, run: F.struct(
            (state["at"] + run["at"]).alias("at"),
            F.concat(state["found"], F.array(F.transform(run["found"], lambda m: _match(
                state["at"] + m["start"], state["at"] + m["stop"], m["value"])))).alias("found")),
        lambda state: F.flatten(state["found"]))


def _match(start: Column, stop: Column, value: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"), value.alias("value"))


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(IP)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _of_kind(text: Column, rank: int) -> Column:
    kind, hint, form = FORMS[rank]
    valid = F.filter(located(text, form), lambda m: _is_valid(kind, m["value"]))
    return F.when(text.rlike(hint), F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["stop"].alias("stop"), F.lit(kind).alias("kind"), m["value"].alias("value"))))


def personal_data(text: Column) -> Column:
    """Addresses and numbers in a text: an array of start, rank (of the kind), stop, kind and value, in this order. Null: none."""
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string,value:string>>")
    return F.array_sort(F.concat(*[F.coalesce(_of_kind(text, rank), none) for rank in range(len(FORMS))]))


def _term(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _terms(text: Column) -> Column:
    """Hashes of the text's distinct words, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), _term))


def revealing_words(docs: DataFrame) -> DataFrame:
    """For each text with words that reveal its personal data: text_hash, size, and their hashes, ``removed`` and ``general``.

    ``docs`` has text, text_hash and size; equal texts count once. A word's
    share of the information about an address or number is 1 where the word
    stands in no text without it, and 0 where it stands with it as often as
    chance would have it.
    """
    docs = docs.filter("text is not null")
    total = docs.select(*KEY).distinct().count()
    entities = F.transform(personal_data(F.col("text")), lambda m: F.xxhash64(m["kind"], F.lower(m["value"])))
    mentions = checkpointed(docs.select(*KEY, F.explode(entities).alias("entity")).distinct())
    # Addresses and numbers that stand in the same texts have the same figures with every word, so they count as one.
    known = checkpointed(mentions.groupBy("entity").agg(F.count("*").alias("mentions"), F.bit_xor(F.xxhash64(*KEY)).alias("holders"))
                         .filter(F.col("mentions") >= LEAST_TEXTS))
    held = checkpointed(mentions.join(known, "entity").groupBy(*KEY).agg(F.collect_set(F.struct("holders", "mentions")).alias("sets")))

    # Each word's texts are counted once for all texts, and once for each set of texts that hold an address or number.
    everywhere = F.array(F.struct(F.lit(None).cast("long").alias("holders"), F.lit(None).cast("long").alias("mentions")))
    words = docs.dropDuplicates(KEY).join(held, KEY, "left").select(
        F.when(F.col("sets").isNull(), everywhere).otherwise(F.concat(everywhere, "sets")).alias("sets"), F.explode(_terms(F.col("text"))).alias("term"))
    counts = words.select("term", F.explode("sets").alias("set")).groupBy("term", "set.holders", "set.mentions").agg(F.count("*").alias("texts"))
    counts = checkpointed(counts.filter(F.col("texts") >= LEAST_TEXTS))
    together = counts.filter("holders is not null").withColumnRenamed("texts", "together")
    informed = together.join(counts.filter("holders is null").select("term", "texts"), "term")
    shared = F.log(F.col("together") * F.lit(float(total)) / (F.col("mentions") * F.col("texts")))
    share = shared / F.log(F.greatest(F.lit(2.0), F.lit(float(total)) / F.col("mentions")))
    revealing = checkpointed(informed.select("holders", "term", share.alias("share")).filter(F.col("share") >= GENERALISE))
    if revealing.count() <= SENT_TO_ALL:
        revealing = F.broadcast(revealing)

    # Only texts with personal data are looked through again.
    holding = docs.filter(F.size(personal_data(F.col("text"))) > 0).dropDuplicates(KEY).join(held, KEY)
    own = holding.select(*KEY, "sets", F.explode(_terms(F.col("text"))).alias("term")).select(*KEY, "term", F.explode("sets.holders").alias("holders"))
    own = own.join(revealing, ["holders", "term"]).groupBy(*KEY, "term").agg(F.max("share").alias("share"))
    return own.groupBy(*KEY).agg(F.collect_list(F.when(F.col("share") >= REMOVE, F.col("term"))).alias("removed"),
                                 F.collect_list(F.when(F.col("share") < REMOVE, F.col("term"))).alias("general"))


def _revealing_spans(text: Column, base: Column, removed: Column, general: Column) -> Column:
    """Where the text's revealing words stand, but for those within its personal data."""
    # Addresses are matched along with words, so that the words within them are passed over.
    words = F.transform(located(text, f"{FORMS[0][2]}|{WORD}"), lambda m: F.struct(m["start"].alias("start"), m["stop"].alias("stop"), _term(m["value"]).alias("term")))
    named = F.transform(words, lambda m: F.struct(
        m["start"].alias("start"), F.lit(len(FORMS)).alias("rank"), m["stop"].alias("stop"),
        F.when(F.array_contains(removed, m["term"]), "term").when(F.array_contains(general, m["term"]), "general").alias("kind")))
    return F.filter(named, lambda m: m["kind"].isNotNull() & ~F.exists(base, lambda b: (b["start"] < m["stop"]) & (b["stop"] > m["start"])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The rows with ``base`` and ``spans``, in place of columns of these names.

    ``base``: addresses and numbers in ``text``; ``spans``: these and all words
    of the text that reveal them. Both are arrays of start, rank, stop and kind,
    sorted; a null or empty text has none. Texts that are equal have equal spans.
    """
    names = [c for c in docs.columns if c not in ("base", "spans")]
    # The caller's columns travel in a struct, so that none clashes with those added here; the text goes along once.
    others = F.struct(F.lit(0).alias("none"), *[F.col(c) for c in names if c != "text"]).alias("others")
    keyed = docs.select(others, "text", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("size"))
    # Kept apart from the join, so that Spark can split the copies of a frequent text over several tasks.
    near = checkpointed(revealing_words(keyed.select("text", *KEY)))
    near = near.select(F.col("text_hash").alias("near_hash"), F.col("size").alias("near_size"), "removed", "general")
    plain = F.transform(personal_data(F.col("text")), lambda m: F.struct(
        m["start"].alias("start"), m["rank"].alias("rank"), m["stop"].alias("stop"), m["kind"].alias("kind")))
    out = keyed.withColumn("base", plain).join(near, (F.col("text_hash") == F.col("near_hash")) & (F.col("size") == F.col("near_size")), "left")
    added = _revealing_spans(F.col("text"), F.col("base"), F.col("removed"), F.col("general"))
    spans = F.when(F.col("near_hash").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", added)))
    return out.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in names], "base", spans.alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span's label in its place; of spans that overlap, the first one's. Parts of the text are masked apart."""
    labels = F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair])

    def masked_part(part: Column, number: Column) -> Column:
        begin = number * PART
        return F.aggregate(
            F.filter(spans, lambda m: (m["start"] < begin + PART) & (m["stop"] > begin)), F.struct(begin.alias("at"), F.lit("").alias("out")),
            lambda s, m: F.when(m["start"] < s["at"], F.struct(F.greatest(s["at"], m["stop"]).alias("at"), s["out"].alias("out"))).otherwise(F.struct(
                m["stop"].alias("at"),
                F.concat(s["out"], F.substring(part, s["at"] - begin + 1, m["start"] - s["at"]), labels[m["kind"]]).alias("out"))),
            lambda s: F.concat(s["out"], F.substring(part, s["at"] - begin + 1, F.lit(PART))))
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)), masked_part), "")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The rows with personal data in ``text`` replaced by its kind, and revealing words generalised or removed."""
    others = F.struct(F.lit(0).alias("none"), *[F.col(c) for c in docs.columns if c != "text"]).alias("others")
    found = find_personal_data(docs.select(others, "text"))
    text = F.when(F.size("spans") > 0, _masked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return found.select(*[text.alias("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])
