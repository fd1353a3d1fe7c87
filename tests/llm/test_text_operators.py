"""Text operators against brute force, round trips and small odd tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentflow.llm import bpe, decontaminate, exact_dedup, jaccard_join, language, quality, surrogates, token_counts, toxicity, url_reputation
from rentflow.llm.automaton import Entry, build
from rentflow.llm.common import texts_among
from rentflow.llm.fm_index import FMIndex

WORDS = "ka lo mi ne pu ra so te vi wu".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(WORDS) for _ in range(3)) for _ in range(n))


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id"), (5, prose(1, 3000))]


def test_encoding_equals_whole_text_encoding(spark):
    ranks = bpe.read_ranks()
    codec = bpe.Codec(ranks)
    pick = random.Random(3)
    parts = ["a", "bc", " ", "  ", "\n\n", "'s", "'ll", "é", "中文", "12", "!?", "　", "\x1c", "😀"]
    rows = [(k, "".join(pick.choice(parts) for _ in range(pick.randint(0, 400)))) for k in range(60)] + ODD + [(99, "x" * 500)]
    got = sorted((r.doc_id or -1, bytes(r.ids)) for r in bpe.encode(table(spark, rows), ranks, chunk=40, overlap=12).collect())
    assert got == sorted((i or -1, np.asarray(codec._split.encode_ordinary(t or ""), "<u4").tobytes()) for i, t in rows)
    assert all(codec.decode(codec.encode(t)) == (t or "").encode() for _, t in rows)


def test_deduplication_checks_full_bytes(spark):
    rows = [(1, "Ab"), (2, "aB"), (3, None), (4, ""), (None, "zz"), (5, "ZZ"), (6, "cc")]
    expected = {(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True), (None, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True)}
    for digest in (exact_dedup.sha256, lambda data: b"same"):
        found = exact_dedup.deduplicate(table(spark, rows), digest).drop("digest").collect()
        assert {tuple(r) for r in found} == expected
    assert exact_dedup.deduplicate(table(spark, [])).count() == 0


def test_deduplication_of_texts_that_share_an_id(spark):
    for digest in (exact_dedup.sha256, lambda data: b"same"):
        found = exact_dedup.deduplicate(table(spark, [(1, "a"), (1, "b"), (2, "A")]), digest).drop("digest").collect()
        assert sorted(map(tuple, found)) == [(1, 1, 1, True), (1, 2, 2, False), (2, 2, 2, True)]


@pytest.mark.parametrize(("most", "per_cent"), [(2000, 80), (5, 80), (2000, 70), (2000, 50)])
def test_similar_groups_equal_brute_force(spark, most, per_cent):
    base = prose(7, 60).split()
    rows = list(ODD)
    for k in range(20):
        pick = random.Random(k)
        rows.append((100 + k, " ".join("new" if pick.random() < k / 300 else w for w in base)))
        # short texts, each with a copy that lacks a word or two
        short = prose(500 + k, 4 + k % 9).split()
        rows += [(200 + 3 * k + j, " ".join(short[j:])) for j in range(3)]
    sets = {i: {tuple(w[k : k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else ({tuple(w)} if w else set())
            for i, w in ((i, (t or "").split()) for i, t in rows if i is not None)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= per_cent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard_join.similar_groups(table(spark, rows), size=3, per_cent=per_cent, most=most).filter("doc_id is not null").collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}


def test_near_copies_of_filled_in_templates_are_not_copied_to_each_other(spark):
    """However many texts share a template, each part holds few copies of a text, and linked texts meet in one."""
    template = prose(3, 120)
    texts = [f"{template} {prose(1000 + k, 60)}" for k in range(240)]
    texts += [f"{t} end" for t in texts[:5]]  # links
    alike = [" ".join(f"{w}{k}" if i == k else w for i, w in enumerate(prose(4, 400).split())) for k in range(120)]
    rows = [(region, k, len(s), bytearray(s.astype("<u8").tobytes())) for region, some in (("a", texts), ("b", alike))
            for k, s in enumerate(jaccard_join.shingles(some, 3))]
    regions = spark.createDataFrame(rows, "region string, set_id long, n long, grams binary")
    parts = [[(r.region, r.set_id) for r in part.select("region", "set_id").collect()] for part in jaccard_join.divide(regions, 90, 10, 10**9)]
    assert max(len(part) for part in parts) <= 2 * jaccard_join.STEPS * len(rows)
    assert sum(region.startswith("a/") for part in parts for region, _ in part) <= 20
    held = {}
    for region, k in (place for part in parts for place in part):
        held.setdefault(region, set()).add(k)
    assert all(any({k, 240 + k} <= own for region, own in held.items() if region[0] == "a") for k in range(5))
    met = {(i, j) for region, own in held.items() if region[0] == "b" for i in own for j in own if i < j}
    assert len(met) == 120 * 119 // 2


def test_anchors_of_linked_sets_meet():
    """Of two linked sets, an anchor remains on both sides after each left out what it can spare."""
    for per_cent in range(10, 101, 10):
        for n in range(1, 120):
            for m in range(max(1, -(-n * per_cent // 100)), n + 1):
                common = max(1, -(-per_cent * (n + m) // (100 + per_cent)))
                if common <= m and not common == n == m:
                    (first, spare), (second, other) = (jaccard_join.anchor_count(k, per_cent) for k in (n, m))
                    assert common - max(n - first, m - second) > max(spare, other)


def test_full_text_index_finds_every_occurrence():
    words = np.random.default_rng(1).integers(0, 3, 400)
    words[200:300] = words[:100]
    text, index = words.tolist(), FMIndex(words, sample=4)
    for start, size in [(0, 1), (5, 4), (50, 10), (390, 10)]:
        phrase = text[start : start + size]
        low, high = index.search(np.array([phrase]), np.array([size]))
        assert sorted(index.locate(np.arange(low[0], high[0]))) == [k for k in range(401 - size) if text[k : k + size] == phrase]


def test_benchmark_windows_are_found_and_cut(spark):
    item = prose(5, 14)
    docs = table(spark, [*ODD, (10, f"before {item.upper()} after"), (11, "a short item"), (12, prose(6, 50))])
    items = table(spark, [(1, item), (2, "Short, item!"), (3, None), (4, ""), (None, "before")], "item_id long, text string")
    found = decontaminate.search_benchmark(docs, items)
    rows = {r.doc_id: r for r in found.select("doc_id", decontaminate.covered(found["leaks.spans"]).alias("n"), "leaks.items",
                                              decontaminate.without_spans(found["text"], found["leaks.spans"]).alias("rest")).collect()}
    assert (rows[10].n, rows[10]["items"], rows[10].rest.split()) == (14, ["1"], ["before", "after"])
    assert (rows[11].n, rows[11]["items"]) == (2, ["2"])
    assert rows[12].n == rows[1].n == 0


def test_automaton_matches_one_edit():
    texts = ["idiot idot idioot xdiot clever abcabzz abxab"]
    _, start, end, edits = build([Entry("idiot"), Entry("abcab", stem=True)]).find(texts)
    assert [(texts[0][a:b], int(e)) for a, b, e in zip(start, end, edits, strict=True)] == [
        ("idiot", 0), ("idot", 1), ("idioot", 1), ("abcabzz", 0), ("abxab", 1)]


@pytest.mark.parametrize(("text", "quoted"), [
    ('he said "you idiot" to me', True), ("„du idiot“, rief er", True), ("il dit « un idiot » et part", True), ("‘the dog’s idiot’ she said", True),
    ("»so ein idiot«", True), ("「idiot」", True), ("idiot", False), ("you don’t know, idiot, what you’re saying", False),
    ('"yes" idiot "no"', False), ("«a» idiot «b»", False), ("« a » idiot « b »", False), ('"idiot', False), ("“a” idiot “b”", False)])
def test_quotations_are_told_from_other_marks(text, quoted):
    """Made-up sentences."""
    start = text.index("idiot")
    assert toxicity.is_quoted(text, start, start + 5) == quoted


def test_toxicity_on_held_out_texts(spark):
    rows = [(k, prose(k, 40) + (" blockhead" if k % 4 == 0 else "") + " " + prose(k + 5000, 9)) for k in range(400)]
    labels = table(spark, [(k, int(k % 4 == 0)) for k in range(300)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    docs = table(spark, rows + [(1000, None), (1001, "")])
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(spark, docs["text"], model).alias("t")).select("doc_id", "t.score").collect()}
    assert all((scores[k] >= 0.7) == (k % 4 == 0) for k in range(300, 400))
    assert scores[1000] == scores[1001] < 0.7
    assert toxicity.fit(docs, labels.limit(0)).lexicon == []


def test_all_telling_terms_are_learned(spark):
    """Made-up texts: each of 450 terms stands in 25 of the toxic ones."""
    pick = random.Random(6)
    made = sorted({"".join(pick.choice("bcdfghj") + pick.choice("aeiou") for _ in range(5)) for _ in range(450)})
    rows = [(k, " ".join(made[j] for j in range(k % 20, len(made), 20)), 1) for k in range(500)] + [(1000 + k, prose(k, 20), 0) for k in range(500)]
    lexicon = toxicity.learn_lexicon(table(spark, rows, "doc_id long, text string, label int"), 500, 500)
    text = " ".join(made)
    found = {text[start:end] for _, start, end, edits in zip(*toxicity.find(toxicity.build_all(lexicon), [text]), strict=True) if not edits}
    assert found == set(made)


def test_language_mixture(spark):
    one, two = "the quick brown fox jumps over lazy dogs and runs away ", "der schnelle braune fuchs springt und läuft dann weiter "
    model = language.fit(table(spark, [(1, one * 9, "en"), (2, two * 9, "de"), (3, "x", None)], "doc_id long, text string, lang string"))
    docs = table(spark, [(1, one), (2, two), (3, None), (4, "12 !"), (5, one * 20 + two * 10)])
    found = {r.doc_id: r.l for r in docs.select("doc_id", language.language(spark, docs["text"], model).alias("l")).collect()}
    assert [found[k].lang for k in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "en"]
    assert set(found[5].shares) == {"en", "de"} and 0.5 < found[5].shares["en"] < 0.8


def test_language_of_odd_tables(spark):
    """Without labels all texts are undetermined; letters beyond U+FFFF are letters (Gothic ones here)."""
    schema = "doc_id long, text string, lang string"
    gothic = "𐌰𐍄𐍄𐌰 𐌿𐌽𐍃𐌰𐍂 𐌸𐌿 𐌹𐌽 𐌷𐌹𐌼𐌹𐌽𐌰𐌼 "
    learned = language.fit(table(spark, [(1, gothic * 5, "got"), (2, prose(1, 50), "x"), (2, prose(1, 50), "x")], schema))
    docs = table(spark, [(1, gothic), (2, None), (3, ""), (4, prose(2, 100_000)), (4, prose(2, 100_000))])
    for model, expected in ((learned, ["got", "und", "und", "x", "x"]), (language.fit(table(spark, [(1, "a", None)], schema)), ["und"] * 5)):
        found = docs.select("doc_id", language.language(spark, docs["text"], model).alias("l")).select("doc_id", "l.lang", "l.score").collect()
        assert [r.lang for r in sorted(found)] == expected
        assert all(r.score == 0 for r in found if r.lang == "und")


def test_rare_languages_are_learned(spark):
    rows = [(k, prose(k, 5), "en") for k in range(400)] + [(1000, "der schnelle braune fuchs", "de")]
    assert language.fit(table(spark, rows, "doc_id long, text string, lang string"), most=10).languages == ["de", "en"]


def test_url_rules_and_reputation(spark):
    pages = [(k, f"http://bad.site.info/{k}") for k in range(40)] + [(100 + k, f"http://h{k}.good.biz/x") for k in range(40)]
    pages += [(200, None), (201, "no scheme"), (202, "http://A.Example.NET/en/x?q"), (203, "http://b.net/"), (203, "http://b.net/")]
    outcomes = table(spark, [(k, 1) for k in range(40)] + [(100 + k, 0) for k in range(40)] + [(200, None)], "page_id long, bad int")
    found = {r.page_id: r for r in url_reputation.judge_urls(table(spark, pages, "page_id long, url string"), outcomes).collect()}
    assert (found[3].verdict, found[103].verdict, found[200].host, found[201].path) == ("block", "allow", "", "")
    assert (found[202].host, found[202].path, found[202].rule, found[202].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert (found[203].rule, found[203].verdict) == ("net/", "block")


def test_registered_domains(spark):
    hosts = {"a.b.co.uk": ("b.co.uk", "co.uk"), "www.tax.gov.uk:443": ("tax.gov.uk", "gov.uk"), "x.y.com": ("y.com", "com"), "10.0.0.1": ("10.0.0.1", ""),
             "10.0.0.1:80": ("10.0.0.1", ""), "[2001:db8::1]:80": ("[2001:db8::1]", ""), "com": ("com", "com"), "": ("", "")}
    host = F.col("host")
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", url_reputation.domain_of(host), url_reputation.suffix_of(host))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == hosts


def test_surrogates_run_out_for_no_kind(spark):
    """More made-up values of one short form than that form has room for."""
    made = {"phone": [f"+1{k:03}" for k in range(600)], "email": [f"{a}@{b}.de" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"],
            "card": [f"{k:02}" for k in range(90)], "ip": [f"10.0.{k}.1" for k in range(200)], "name": [f"m {chr(0x5d0 + k)}" for k in range(27)]}
    values = [(kind, value) for kind, own in made.items() for value in own]
    found = surrogates.distinct_surrogates(table(spark, values, "kind string, value string"), b"key").collect()
    drawn = {(r.kind, r.surrogate) for r in found}
    assert len(found) == len(drawn) == len(values) and not drawn & set(values)


def test_surrogates_leave_clean_text_and_keep_scripts(spark):
    """All names, numbers and addresses are made up."""
    clean = "The stock rose +1500 points at 10:30, by 0.5 to 12 345; see std::move and room 030 12."
    rows = [(1, clean), (2, "Mr Παπαδόπουλος"), (3, "Dr 王小明"), (4, "Ring 030 1234567 or +49 30 1234567"), (5, "from 2001:db8::17 and 2003:0:0:1:2:3:4:5."), (6, "господин Иванов")]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, rows), b"key").collect()}
    assert [found[k].n_replaced for k in range(1, 7)] == [0, 1, 1, 2, 2, 1] and found[1].text == clean
    for k, script in ((2, "GREEK"), (3, "CJK"), (6, "CYRILLIC")):
        name = found[k].text.split(" ", 1)[1]
        assert name != rows[k - 1][1].split(" ", 1)[1] and all(unicodedata.name(c).startswith(script) for c in name if c.isalpha())
    assert "1234567" not in found[4].text and "::17" not in found[5].text


def test_surrogates_keep_coreference_and_distinctness(spark):
    rows = [(1, "Write to Ann@a.example or +1 (017) 555-7713, Mr. John Smith"), (2, "ann@a.example, +1 017 555 7713, Mr John Smith"), (3, None), (4, "")]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, rows), b"key").collect()}
    assert [found[k].n_replaced for k in (1, 2, 3, 4)] == [3, 3, 0, 0] and found[3].text is None
    assert "Smith" not in found[1].text and found[1].text.split("Mr. ")[1] == found[2].text.split("Mr ")[1]
    values = table(spark, [("name", f"m person{k}") for k in range(900)], "kind string, value string")
    assert surrogates.distinct_surrogates(values, b"key").select("surrogate").distinct().count() == 900
    # more than single and double family names can serve
    values = table(spark, [("name", f"m имя{k}") for k in range(1500)], "kind string, value string")
    assert surrogates.distinct_surrogates(values, b"key").select("surrogate").distinct().count() == 1500


def test_surrogates_follow_a_person_through_titles_and_bare_names(spark):
    """All names are made up."""
    rows = [(1, "Mr. John Smith called. Smith said: John Smith, not Mrs Smith. Mr Smith left."), (2, "Dr Anna Weber"), (3, "Frau Anna Weber"),
            (4, "Smith")]
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(table(spark, rows), b"key").collect()}
    first, last = found[1].split(" called")[0].split(" ")[1:]
    other = found[1].split("Mrs ")[1].split(".")[0]
    assert other not in ("Smith", last)
    assert found[1] == f"Mr. {first} {last} called. {last} said: {first} {last}, not Mrs {other}. Mr {last} left."
    assert found[2].removeprefix("Dr ") == found[3].removeprefix("Frau ") != "Anna Weber"
    assert found[4] == "Smith"


def test_edits_update_counts():
    codec, pick = bpe.Codec(bpe.read_ranks()), random.Random(4)
    for seed in range(30):
        text = prose(seed, 400) if seed else ""
        parts = token_counts.leaves(text)
        tree = token_counts.SegmentTree(np.array([len(p) for p in parts], int), np.array([token_counts.count(codec, p) for p in parts], int))
        for _ in range(6):
            text, _ = token_counts.edit(tree, text, pick.randint(0, len(text) + 2), pick.randint(0, 30), pick.choice(["", " x ", "né\n"]), codec)
            assert tree.sums[1].tolist() == [len(text), token_counts.count(codec, text)]


def test_growing_text_keeps_small_leaves():
    codec, text = bpe.Codec(bpe.read_ranks()), ""
    tree = token_counts.SegmentTree(np.zeros(0, int), np.zeros(0, int))
    for k in range(400):
        text, encoded = token_counts.edit(tree, text, len(text), 0, " " + prose(k, 15), codec)
        assert encoded <= 4 * token_counts.LEAF_CHARS
    assert tree.sums[1].tolist() == [len(text), token_counts.count(codec, text)]


def test_spelling_model_is_a_distribution(spark):
    model = quality.learn_spelling(table(spark, [(k, prose(k, 30)) for k in range(20)] + [(99, None)]))
    assert np.allclose(np.exp(model.astype(float)).reshape(-1, quality.SYMBOLS).sum(axis=1), 1, atol=0.01)


def test_perplexity_equals_brute_force(spark):
    pick = random.Random(8)
    common = prose(5, 40).split()
    trusted = [(k, " ".join(pick.choice(common) if pick.random() < 0.7 else prose(100 * k + j, 1) for j in range(40))) for k in range(30)]

    def pairs(text: str) -> list[tuple[str, str]]:
        said = ["", *text.split(" "), ""]
        return list(zip(said, said[1:]))

    def cuts(counts: Counter) -> list[float]:
        sizes = Counter(counts.values())
        one, two, three, four = (max(sizes[k], 1) for k in (1, 2, 3, 4))
        y = one / (one + 2 * two)
        return [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.05) for k, a, b in ((1, one, two), (2, two, three), (3, three, four))]

    together = Counter(pair for _, text in trusted for pair in pairs(text))
    seen = Counter(word for _, word in together)
    cut, cut_pair = cuts(seen), cuts(together)
    left, total = sum(cut[min(n, 3) - 1] for n in seen.values()), sum(seen.values())
    after, rest = Counter(), Counter()
    for (before, _), n in together.items():
        after[before] += n
        rest[before] += cut_pair[min(n, 3) - 1]
    spelling = np.exp(quality.learn_spelling(table(spark, trusted)).astype(float))
    letters = np.exp(quality.learn_characters(table(spark, trusted)).astype(float))

    def chance(before: str, word: str) -> float:
        marks, spelled = [0] * 3 + [ord(c) - 96 for c in word] + [0], 1.0
        for k in range(3, len(marks)):
            spelled *= spelling[((marks[k - 3] * 32 + marks[k - 2]) * 32 + marks[k - 1]) * 32 + marks[k]] * letters[marks[k] and marks[k] + 96]
        n = seen[word]
        alone = (n - cut[min(n, 3) - 1] if n else 0) / total + left / total * spelled
        if not after[before]:
            return alone
        n = together[before, word]
        return (n - cut_pair[min(n, 3) - 1] if n else 0) / after[before] + rest[before] / after[before] * alone

    docs = [(k, None, t) for k, t in trusted[:5]] + [(50, "x", prose(77, 300)), (50, "x", prose(77, 300)), (None, "x", "a  b "), (51, "x", None), (52, None, "")]
    found = quality.perplexities(table(spark, docs, "doc_id long, lang string, text string"), table(spark, trusted)).collect()
    assert len(found) == len(docs)
    expected = {i: t and math.exp(-sum(math.log(chance(*pair)) for pair in pairs(t)) / (len(t) + 1)) for i, _, t in docs}
    for row in found:
        assert row.perplexity == (pytest.approx(expected[row.doc_id], rel=1e-4) if expected[row.doc_id] else None)


def test_perplexity_tells_text_from_its_words_in_another_order(spark):
    pick, known = random.Random(4), prose(31, 40).split()
    follow = {word: pick.sample(known, 3) for word in known}

    def text(n: int) -> list[str]:
        said = [pick.choice(known)]
        while len(said) < n:
            said.append(pick.choice(follow[said[-1]]))
        return said

    trusted, real = [(k, " ".join(text(80))) for k in range(30)], text(80)
    docs = table(spark, [(1, None, " ".join(real)), (2, None, " ".join(pick.sample(real, 80)))], "doc_id long, lang string, text string")
    found = {r.doc_id: r.perplexity for r in quality.perplexities(docs, table(spark, trusted)).collect()}
    assert found[2] > 1.2 * found[1]


def test_perplexity_tells_words_of_every_script_from_random_letters(spark):
    """All texts are made up: the second of each pair has the letters of the first in another order."""
    for alphabet in ("авеиклмнорст", "αεικλμνοπρστ", "的一是不了人我在有他这中", "0123456789"):
        pick = random.Random(2)
        known = ["".join(pick.choice(alphabet) for _ in range(6)) for _ in range(30)]
        trusted = [(k, " ".join(pick.choice(known) for _ in range(60))) for k in range(20)]
        real = [pick.choice(known) for _ in range(60)]
        mixed = ["".join(pick.sample(word, 6)) for word in real]
        docs = table(spark, [(1, None, " ".join(real)), (2, None, " ".join(mixed))], "doc_id long, lang string, text string")
        found = {r.doc_id: r.perplexity for r in quality.perplexities(docs, table(spark, trusted)).collect()}
        assert found[2] > 2 * found[1]


def test_texts_among_ids(spark):
    docs = table(spark, [(k, f"t{k}") for k in range(3000)] + [(7, "t7"), (None, "none")])
    wanted = table(spark, [(k * 3,) for k in range(900)] + [(7,), (None,), (99_999,)], "doc_id long")
    assert sorted(r.text for r in texts_among(docs, wanted).collect()) == sorted([f"t{k * 3}" for k in range(900)] + ["t7"] * 2)
    assert texts_among(docs, wanted.limit(0)).count() == 0


def test_quality_of_odd_tables(spark):
    schema = "doc_id long, lang string, text string, perplexity int"
    docs = table(spark, [(i, None if i == 4 else "x", t, 0) for i, t in ODD], schema)
    for ids in ([], [(5,), (4,), (None,)]):
        rows = quality.judge_quality(docs, table(spark, ids, "doc_id long")).collect()
        assert len(rows) == len(ODD) and {r.keep for r in rows if r.doc_id in (1, 2)} == {False}
    assert quality.judge_quality(table(spark, [], schema), table(spark, [(1,)], "doc_id long")).count() == 0


def test_pipeline_stages_keep_columns_and_take_effect(spark, scratch):
    item, copy = prose(900, 20), prose(901, 80)
    rows = [(k, prose(k, 60), "x") for k in range(60)] + [(200, copy, "x"), (201, copy, "x"), (202, copy + " end", "x"), (203, f"{prose(3, 60)} {item}", None), (204, None, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, found string").write.parquet(f"{scratch}/small/documents.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/small/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/small/benchmark.parquet")
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, f"{scratch}/small").collect()}
    assert set(result) == {*range(60), 201, 203, 204} - ({3} if 3 not in result else set())
    assert result[204].n_tokens == 0 and result[5].decoded_sha256 == hashlib.sha256(prose(5, 60).encode()).hexdigest()


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 1 << 40, (1 << 64) - 1], np.uint64)
    assert (quality.unpacked(quality.packed(numbers)) == numbers).all()
    assert len(quality.unpacked(quality.packed(numbers[:0]))) == 0


def test_quality_without_trusted_texts_keeps_every_text(spark):
    docs = table(spark, [(1, None, "ka lo"), (1, None, "ka lo"), (None, "x", "mi"), (2, "x", None)], "doc_id long, lang string, text string")
    found = quality.judge_quality(docs, table(spark, [], "doc_id long")).collect()
    assert sorted((r.doc_id or 0, r.keep, r.perplexity is None) for r in found) == [(0, True, False), (1, True, False), (1, True, False), (2, False, True)]


def test_pipeline_tasks_hold_one_python_worker(spark, scratch):
    folder = f"{scratch}/one-worker"
    item = prose(910, 20)
    docs = table(spark, [(1, prose(1, 40)), (2, f"{prose(2, 40)} {item} {prose(3, 9)}"), (3, None)])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {}
    for stage in (corpus_pipeline.benchmark_passages, corpus_pipeline.token_ids):
        result = stage(spark, docs, folder)
        # each operator that calls Python keeps a worker of its own in every task
        assert result._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
        found[stage.__name__] = {r.doc_id: r for r in result.collect()}
    assert found["benchmark_passages"][2].text == f"{prose(2, 40)} \n {prose(3, 9)}"
    assert found["benchmark_passages"][1].text == prose(1, 40) and found["benchmark_passages"][3].text is None
    assert found["token_ids"][3].n_tokens == 0
