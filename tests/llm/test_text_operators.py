"""Text operators against brute force on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tabfit.llm import (byte_pairs, decontamination, extraction, fingerprints, language, near_duplicates, personal_data, sharding,
                        toxicity, url_filter)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def words(seed, n, of=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(of)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows():
    base = words(1, 200, 10**6)
    changed = [*base[:60], "other", *base[61:]]
    return [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(changed).upper()), (4, " ".join(words(2, 300, 10**6))), (5, None),
            (6, ""), (7, " \n"), (8, "one two"), (9, "one two"), (None, " ".join(base)), (10, "é" * 3000), (4, "again with the same number"),
            (11, " ".join(changed[:150])), (12, " ".join(words(3, 30000, 10**6)))]


def components_by_brute_force(rows):
    sets = []
    for _, text in rows:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if x]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for _ in rows:
        for i, j in itertools.combinations(range(len(rows)), 2):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                label[i] = label[j] = min(label[i], label[j])
    least = {c: min((rows[i][0] for i in range(len(rows)) if label[i] == c and rows[i][0] is not None), default=None) for c in set(label)}
    return sorted((str(d), len(s), str(least[c])) for (d, _), s, c in zip(rows, sets, label))


def test_near_duplicates_match_brute_force(spark, odd_rows):
    got = near_duplicates.near_duplicate_components(frame(spark, odd_rows)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == components_by_brute_force(odd_rows)


def test_a_group_of_near_copies_larger_than_a_node_and_a_block_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SETS", 10)
    monkeypatch.setattr(near_duplicates, "GROUP_BYTES", 20_000)
    base, rows = words(5, 120, 10**6), []
    for i in range(60):
        copy = list(base)
        copy[(2 * i) % 120] = f"new{i}"
        rows.append((i, " ".join(copy)))
    got = near_duplicates.near_duplicate_components(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == components_by_brute_force(rows)


@pytest.mark.parametrize("blocks", [1, 2])
def test_sets_far_apart_in_a_large_node_meet(blocks):
    n, draw = 1600, np.random.default_rng(1)
    tokens = draw.integers(0, 256, (n // 2, near_duplicates.TOKENS), np.uint8)
    tokens = np.concatenate((tokens, tokens[::-1]))
    node = np.zeros(n, np.int64)
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in (node, node, np.arange(n) * blocks // n, np.arange(n), [t.tobytes() for t in tokens])],
                                       ["node", "task", "side", "rec", "tokens"])
    pairs = {frozenset(x.values()) for edges in near_duplicates._loose_edges(iter([batch])) for x in edges.to_pylist()}
    assert pairs == {frozenset((i, n - 1 - i)) for i in range(n // 2)}


def test_a_large_node_in_several_blocks_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SETS", 5)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 7)
    base = words(6, 120, 10**6)
    rows = [(i, " ".join([*base[:3 * i], f"new{i}", *base[3 * i + 1:]])) for i in range(40)]
    got = near_duplicates.near_duplicate_components(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == components_by_brute_force(rows)


def test_one_document_of_each_group_stays(spark, odd_rows):
    docs = frame(spark, odd_rows).withColumn("text_hash_", F.lit(1))
    kept = sorted((str(r.doc_id), r.text_hash_) for r in near_duplicates.without_near_duplicates(docs).collect())
    assert kept == sorted((x, 1) for x in ["1", "4", "4", "5", "6", "7", "8", "10", "11", "12"])
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_phrases_match_brute_force(spark):
    phrase, short = words(7, 40), ["just", "three", "words"]
    benchmark = [(1, " ".join(phrase)), (2, " ".join(short)), (3, None), (4, ""), (None, "no number"), (11, " ".join(phrase[5:30]))]
    docs = [(1, "x " + ", ".join(phrase[3:20]) + " y"), (2, "Just THREE words"), (3, " ".join(phrase[:12])), (4, None), (5, "no number here"),
            (6, " ".join([*words(8, 2000), *phrase, *short])), (7, "just three"), (7, "é just three words é")]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    expected = []
    for doc, text in docs:
        own, hit, items = split(text), set(), set()
        for item, phrase_text in benchmark:
            of = split(phrase_text)
            k = min(13, len(of))
            windows = {tuple(of[i:i + k]) for i in range(len(of) - k + 1)} if k else set()
            at = [i for i in range(len(own) - k + 1) if tuple(own[i:i + k]) in windows] if k else []
            hit |= {i + j for i in at for j in range(k)}
            items |= {str(item)} if at and item is not None else set()
        expected.append((doc, len(own), len(hit), sorted(items)))
    found = decontamination.benchmark_hits(frame(spark, docs), frame(spark, benchmark, "item_id long, text string"))
    got = [(r.doc_id, r.n_words, sum(s.words for s in r.spans), r["items"]) for r in found.collect()]
    assert sorted(got) == sorted(expected)


def test_benchmark_in_several_blocks_gives_the_same(spark, monkeypatch):
    benchmark = frame(spark, [(i, " ".join(words(i, 30))) for i in range(20)], "item_id long, text string")
    docs = frame(spark, [(i, " ".join([*words(i, 25), "é", *words(i + 1, 20)])) for i in range(20)])
    whole = sorted(decontamination.benchmark_hits(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 500)
    assert sorted(decontamination.benchmark_hits(docs, benchmark).collect()) == whole
    assert sum(len(r.spans) for r in whole) >= 20


def test_ids_equal_those_of_merging_by_rank(spark):
    ranks = byte_pairs.read_ranks()
    own = byte_pairs.byte_pairs(ranks)
    other = tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=own.ranks, special_tokens={})
    draw = random.Random(3)
    texts = ["".join(draw.choice(letters) for _ in range(n)) for letters in ("ab", "the andion", "a \n\té", "日本 ??!", "0123 a") for n in (1, 7, 60, 900)]
    texts += [None, "", "<|endoftext|> it's", "a  b   c ", " a\u00a0 b", "x" * 50_000]
    encoded = byte_pairs.encode_texts(frame(spark, list(enumerate(texts))), ranks)
    for row in byte_pairs.decode_tokens(encoded, ranks).collect():
        assert row.token_ids == other.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


# Addresses and numbers below are invented.
def test_personal_data_matches_python_expressions(spark):
    texts = ["write a.b@c.de_f@g.hi. or x@y", "1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (555) 010-9999 +12",
             None, "", "é@é ü@a.b 😀 me@x.yz", "0" * 3000, "a" * 20_000 + "@b.c", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0 1 2", "+4111111111111111"]
    forms = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
             ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0
        return {"email": True, "ip": all(int(x) <= 255 for x in value.split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    for row in personal_data.find_personal_data(frame(spark, list(enumerate(texts)))).collect():
        expected = sorted((m.start(), i, m.end(), kind) for i, (kind, form) in enumerate(forms)
                          for m in re.finditer(form, row.text or "") if valid(kind, m[0]))
        assert [tuple(s) for s in row.base] == expected


def test_words_that_reveal_an_address_are_masked_and_others_stay(spark):
    rows = [(i, f"{' '.join('the'.join(words(i, 3)))} ordinary Zanzibar writes to me{i % 2}@example.org about ordinary things") for i in range(0, 8, 2)]
    rows += [(100 + i, f"ordinary text number {i} about things") for i in range(40)]
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(frame(spark, rows)).collect()}
    assert "Zanzibar" not in clean[0] and "[EMAIL]" in clean[0] and "ordinary" in clean[0]
    assert clean[100] == rows[4][1]


def test_revealing_words_match_brute_force(spark):
    # Made-up people: short names, names at a text's ends and far from the address, repeated texts, letters that change their length in lower case.
    filler = [" ".join("".join(random.Random(i * 50 + j).choices("abcdef", k=2)) for j in range(60)) for i in range(40)]
    rows = [f"Li {text} zhu@example.org {text} Zhu, İnci" for text in filler[:4]] + [f"{text} 10.0.0.1 likes Zhu{i % 2}" for i, text in enumerate(filler[4:9])]
    rows += [filler[9] + " éa@b.cd li Qo", filler[10] + " a@b.cd Qo", filler[11] + " A@B.CD qo qo"] + filler[12:] + [rows[0]] * 5 + [None, ""]
    data = frame(spark, list(enumerate(rows))).withColumn("size", F.lit("clash"))
    found = {r.doc_id: r for r in personal_data.find_personal_data(data).collect()}

    texts = {text: ({(s.kind, text[s.start:s.stop].lower()) for s in found[i].base}, {w.lower() for w in re.findall(r"[^\W\d_]+", text)})
             for i, text in enumerate(rows) if text is not None}
    share = {}
    for entity in set().union(*(entities for entities, _ in texts.values())):
        holders = [terms for entities, terms in texts.values() if entity in entities]
        for term in set().union(*holders):
            both, all_ = sum(term in terms for terms in holders), sum(term in terms for _, terms in texts.values())
            if both >= 3:
                share[entity, term] = math.log(both * len(texts) / (len(holders) * all_)) / math.log(max(2, len(texts) / len(holders)))
    added = 0
    for i, text in enumerate(rows):
        expected = [tuple(s) for s in found[i].base]
        for m in re.finditer(r"[^\W\d_]+", text or ""):
            most = max((share.get((entity, m[0].lower()), 0) for entity in texts[text][0]), default=0)
            if most >= 0.8 and not any(s.start < m.end() and s.stop > m.start() for s in found[i].base):
                expected.append((m.start(), 4, m.end(), "term" if most >= 0.95 else "general"))
        assert [tuple(s) for s in found[i].spans] == sorted(expected)
        added += len(found[i].spans) - len(found[i].base)
    assert added >= 12 and found[0].size == "clash"


def test_a_text_with_very_many_addresses_is_masked(spark):
    text = " ".join(f"to me{i}@example.org" for i in range(30_000))
    got = personal_data.without_personal_data(frame(spark, [(1, text), (2, text + "."), (3, text + "!"), (4, "to you")])).orderBy("doc_id").collect()
    assert [r.text for r in got] == [" ".join(["to [EMAIL]"] * 30_000) + end for end in ("", ".", "!")] + ["to you"]


def test_languages_are_told_apart(spark):
    parts = {"aa": ["tsa", "kor", "mip", "zul"], "bb": ["ela", "oni", "ura", "ebi"]}
    draw = random.Random(1)
    rows = [(i, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(40)), lang) for i in range(120) for lang in parts]
    data = frame(spark, rows, "doc_id long, text string, lang string")
    models = language.train_language_models(data.filter("doc_id < 80"))
    found = language.identify_language(data.filter("doc_id >= 80").withColumn("score", F.lit("clash")), models).collect()
    assert all(r.language == r.lang and 0 <= r.score <= 1 for r in found)
    odd = language.identify_language(frame(spark, [(1, None), (2, ""), (3, "12 ?!"), (4, "漢字")]), models).collect()
    assert [r.language for r in odd[:3]] == ["und"] * 3 and odd[3].rejected and odd[3].language in parts
    assert language.train_language_models(data.limit(0)) is None


def test_every_language_is_learned_from_all_of_its_texts(spark):
    # Made-up languages, stored one after the other; each has a word of its own that a single text holds.
    rows = [(i, f"{chr(97 + i // 500) * 3} mip kor" + (f" q{chr(97 + i // 500)}x" if i % 500 == 77 else ""), f"l{i // 500}") for i in range(5000)]
    rows += [(5000 + i, f"zul {'tsa' if i == 1234 else 'ebi'}", "many") for i in range(3000)]
    models = language.train_language_models(frame(spark, rows, "doc_id long, text string, lang string").repartition(3, "lang"))
    asked = [(i, f"q{chr(97 + i)}x", f"l{i}") for i in range(10)] + [(10, "tsa", "many")]
    found = language.identify_language(frame(spark, asked, "doc_id long, text string, lang string"), models).collect()
    assert [r.language for r in found] == [r.lang for r in found]


def test_toxic_documents_and_their_sentences_are_found(spark):
    rows = [(i, f"{' '.join(words(i, 20))}. {' '.join(words(i + 999, 9))}{' gnarf' if i % 4 == 0 else ''}. {' '.join(words(i + 500, 5))}", int(i % 4 == 0))
            for i in range(600)]
    data = frame(spark, rows, "doc_id long, text string, toxic int")
    model = toxicity.train_sentence_model(data.filter("doc_id < 400"))
    found = toxicity.score_toxicity(data.filter("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in found) >= 0.98 * len(found)
    assert all("gnarf" in r.text[s.start:s.stop] for r in found if r.toxic for s in r.offending)
    odd = toxicity.score_toxicity(frame(spark, [(1, None), (2, ""), (3, "...")]), model).collect()
    assert [r.score for r in odd] == [0.0] * 3


def test_url_rules_and_letters(spark):
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "good.net", "/en/")]
    rows = [(i, f"http://{'spam' if i % 2 else 'news'}{i}.{'net' if i % 2 else 'good.net'}/en/{i}") for i in range(200)]
    rows += [(900, "https://spam77.org/en/1"), (901, "x://news7.good.org/en/2?q"), (902, None), (903, "no scheme"), (904, "HTTP://A.GOOD.NET#x")]
    got = {r.page_id: r for r in url_filter.judge_urls(frame(spark, rows, "page_id long, url string"), rules).collect()}
    assert (got[1].rule, got[1].verdict, got[2].rule, got[2].verdict) == ("net/", "block", "good.net/en/", "allow")
    assert (got[900].verdict, got[900].rule, got[901].verdict, got[901].host, got[901].path) == ("block", None, "allow", "news7.good.org", "/en/2")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (902, 903, 904)] == [("", "", None), ("", "", None), ("a.good.net", "", None)]


def test_url_verdicts_match_brute_force_and_stay_when_rows_repeat(spark):
    # Made-up addresses; only the first two hosts have a rule.
    rules, draw = [url_filter.Rule("block", "bad.net"), url_filter.Rule("allow", "good.net")], random.Random(5)
    parts = {"bad.net": "xyz", "good.net": "abc", "other.org": "abcxyz"}
    urls = [f"http://{host}/{''.join(draw.choices(letters, k=draw.randrange(3, 12)))}" for host, letters in parts.items() for _ in range(60)] + ["http://Ω", "x"]
    known = {u[7:]: "good" in u for u in urls if ".net" in u}
    counts = {}
    for address, allowed in known.items():
        for start, stop in itertools.combinations(range(len(address) + 1), 2):
            if stop - start <= url_filter.LONGEST:
                counts.setdefault(address[start:stop], [0, 0])[not allowed] += 1
    counts = {stretch: n for stretch, n in counts.items() if sum(n) >= url_filter.LEAST}
    letters = [sum(len(a) for a, allowed in known.items() if allowed == side) for side in (True, False)]

    def mean_ratio(address):
        total = 0
        for stop in range(1, len(address) + 1):
            longest = next((address[i:stop] for i in range(max(0, stop - url_filter.LONGEST), stop) if address[i:stop] in counts), None)
            if longest:
                before = counts.get(longest[:-1], letters) if len(longest) > 1 else letters
                allow, block = ((n + url_filter.SMOOTHING * url_filter.UNSEEN) / (b + url_filter.SMOOTHING) for n, b in zip(counts[longest], before))
                total += math.log(allow / block)
        return total / len(address)

    data = frame(spark, list(enumerate(urls)), "page_id long, url string")
    once = {r.page_id: r for r in url_filter.judge_urls(data, rules).collect()}
    limits = {round(mean_ratio(urls[i][7:]) - once[i].likeness, 6) for i in range(180)}
    assert len(limits) == 1 and once[180].likeness == once[181].likeness == 0
    repeated = data.select("*", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("copy"))
    assert {(r.page_id, r.verdict) for r in url_filter.judge_urls(repeated, rules).collect()} == {(i, r.verdict) for i, r in once.items()}


def test_winnowing_keeps_the_rightmost_least_hash_of_each_window(spark):
    rows = [(i, " ".join(words(i, n, 12))) for i, n in enumerate((0, 1, 3, 5, 9, 40, 300))] + [(50, "?!"), (51, None)]
    data = frame(spark, rows)
    full = data.select("text", fingerprints.winnow(F.col("text")).alias("kept")).collect()
    for row in full:
        places = [0xFFFFFFFF - (x & 0xFFFFFFFF) for x in row.kept]
        assert places == sorted(places) and len(row.kept) == len(set(row.kept))
        n = len((row.text or "").split())
        if n >= 8:  # no window is without a kept place
            assert all(any(i <= p < i + 6 for p in places) for i in range(n - 2 - 5))
        assert bool(row.kept) == bool(row.text)


def test_the_next_document_follows_by_id(spark):
    rows = [(i * 7 % 101, f"text {i} " * (i % 9)) for i in range(101)] + [(None, "alone alone alone"), (500, None)]
    got = {r.doc_id: r.edited for r in fingerprints.compare_with_following(frame(spark, rows)).collect()}
    order = sorted((d, t or "") for d, t in rows if d is not None)
    for (doc, text), (_, after) in zip(order, [*order[1:], order[0]]):
        q = len(text) // 4
        assert got[doc] == text[:len(text) - q] + after[:q]
    assert got[None] == "alone alone a"


def test_shards_are_even_and_groups_stay_together(spark):
    draw = random.Random(2)
    rows = [(i, draw.randrange(50, 500), i if i % 10 else 0) for i in range(4000)]
    data = frame(spark, rows, "id long, weight long, group long").withColumn("size", F.when(F.col("group") == 0, 1).otherwise(F.col("weight")))
    got = sharding.kd_shards(data, ["size"], 8).collect()
    sums = [sum(r.weight for r in got if r.shard == s) for s in range(8)]
    assert len(got) == 4000 and max(sums) < 1.02 * min(sums)
    assert len({r.shard for r in got if r.group == 0}) == 1
    for s in range(8):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    assert sharding.kd_shards(data.limit(0), ["size"], 4).count() == 0
    assert sharding.kd_shards(data.limit(1), ["size"], 4).count() == 1


def test_main_text_of_pages(spark):
    def page(i, extra=""):
        return (f"<html><head><title>T</title></head><body><div class='top'>Welcome</div><nav><a>Home</a></nav><div class='c1'><h1>Title {i}</h1>"
                f"<p>Body <b>bo</b>ld {' '.join(words(i, 30))} &amp; more<p>Second\n  {i}{extra}</div><div class='comments'><p>Nice {i}</p></div>"
                f"<footer>&copy; us</footer><script>var x = '<p>no</p>'</script>")
    rows = [(i, f"http://a.b/{i}", page(i)) for i in range(9)] + [(20, "http://c.d/", None), (21, None, ""), (22, None, page(22)), (23, "x", "plain text")]
    got = {r.page_id: r.text for r in extraction.extract_main_text(frame(spark, rows, "page_id long, url string, html string")).collect()}
    for i in (*range(9), 22):
        assert got[i].endswith(f"Title {i} Body bold {' '.join(words(i, 30))} & more Second {i}"), got[i]
        assert "Nice" not in got[i] and "Home" not in got[i]
    assert (got[20], got[21], got[23]) == ("", "", "plain text")


def test_classes_of_the_whole_page_or_article_leave_its_text():
    page = ("<html class='has-header'><body class='no-sidebar'><div class='sidebar'>Aside</div><main id='main-nav'>"
            "<article class='post comments-open'><p>Body text</p><div class='comments'>Nice</div></article></main></body></html>")
    wrapper = extraction._written(extraction.infer_wrapper([page, page.replace("Body", "Other")]))
    assert extraction.main_text(page, wrapper) == extraction.main_text(page, None) == "Body text"


def test_folds_follow_the_checksum_of_the_key(spark):
    from tabfit.llm.samples import fold
    got = frame(spark, [(i, "") for i in range(50)]).select("doc_id", fold("doc_id", 5).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.doc_id).encode()) % 5 for r in got)
