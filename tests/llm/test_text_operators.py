"""The text operators against brute force and on odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import time
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farescope.llm import (
    benchmark_overlap,
    chat_format,
    credential_formats,
    html_content,
    interpolated_lm,
    length_buckets,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    words,
)
from farescope.llm.queries import conversation_digests

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefghijklmnoprstuvw", k=RANDOM.randint(2, 9))) for _ in range(900)]


def prose(count, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=count))


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "a"), (4, "a"), (None, "no id here"), (5, "x" * 300_000), (6, "é ü 😀 ß\x01"), (7, prose(20_000, 1))]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_hashed_words_match_a_pattern():
    texts = [text for _, text in ODD] + ["Ab ab AB", "end", "start"]
    found = words.hashed_words(pa.array(texts))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) for text in texts]
    assert found.counts.tolist() == [len(row) for row in expected]
    flat = [word for row in expected for word in row]
    assert len(set(zip(flat, found.hashes.tolist()))) == len(set(flat)) == len(set(found.hashes.tolist()))


def test_language_model_base_scores_and_held_out_gain(texts):
    rows = ODD + [(100 + i, " ".join(f"{word} {word}s" for word in random.Random(i).choices(VOCABULARY[:40], k=60))) for i in range(60)]
    table = texts(rows)
    training = table.where("doc_id IS NULL OR doc_id % 4 != 0").selectExpr("text", "coalesce(doc_id % 4 = 1, false) AS held")
    model = interpolated_lm.fit_interpolated_model(training, frequent_words=500)
    found = interpolated_lm.score_texts(table, model, common_pairs=50).collect()

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [None]

    counts = Counter(token for i, text in rows if i is None or i % 4 for token in tokens(text))
    total = sum(counts.values())

    def base(text):
        return sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))) for token in tokens(text))

    expected = sorted((str(i), len(tokens(t)), sum(counts[x] > 0 for x in tokens(t)), round(base(t), 5)) for i, t in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 5)) for r in found) == expected
    held = [r for r in found if r.doc_id and r.doc_id >= 100 and r.doc_id % 4 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_counts_pairs_of_rare_words(texts):
    """Scores equal those of a direct count of all pairs, however few words are frequent."""
    names = [f"w{i}" for i in range(9_000)]  # each is followed by its own partner only
    rows = [(i, " ".join(f"{name} {name}x" for name in names[i % 30 :: 30])) for i in range(90)]
    table = texts([*rows, (90, "w1 w1x"), (91, "w1 w2x"), (92, "w1x new")])
    training = table.where("doc_id < 90").selectExpr("text", "doc_id >= 60 AS held")
    for frequent_words, common_pairs in ((1 << 19, 1 << 20), (0, 0)):
        model = interpolated_lm.fit_interpolated_model(training, frequent_words)
        found = {r.doc_id: r.score for r in interpolated_lm.score_texts(table, model, common_pairs).collect()}
        assert found[90] > found[91] + 2

        pairs, words = Counter(), Counter()
        for _, text in rows:
            tokens = [*text.split(), None]
            words.update(tokens)
            pairs.update(zip([None, *tokens], tokens))

        def probability(before, word):
            share = model.alike / (len(words) + 1) + (1 - model.alike) * words[word] / sum(words.values())
            weight = model.follow[math.ceil(math.log2(words[before] + 1))]
            return (1 - weight) * share + weight * pairs[before, word] / max(words[before], 1)

        for row, text in ((0, rows[0][1]), (90, "w1 w1x"), (91, "w1 w2x"), (92, "w1x new")):
            tokens = [*text.split(), None]
            assert found[row] == pytest.approx(sum(math.log10(probability(*pair)) for pair in zip([None, *tokens], tokens)))


def test_bucket_lengths_are_optimal():
    draw = np.random.default_rng(3)
    for _ in range(60):
        size, buckets = int(draw.integers(1, 8)), int(draw.integers(1, 5))
        lengths, counts = np.sort(draw.choice(40, size, replace=False)), draw.integers(1, 9, size)

        def cost(chosen):
            return sum(n * min(limit for limit in chosen if limit >= length) for length, n in zip(lengths, counts))

        best = min(cost(some) for k in range(1, min(buckets, size) + 1) for some in itertools.combinations(lengths.tolist(), k)
                   if some[-1] == lengths[-1])
        assert cost(length_buckets.bucket_lengths(lengths, counts, buckets)) == best


def test_batches_hold_every_token_once(texts):
    rows = ODD + [(i, "w" * (i % 50)) for i in range(10, 400)]
    found = length_buckets.pack_documents(texts(rows), length_buckets.byte_tokens(F.col("text")), window=1000, budget=2000, buckets=4).collect()
    assert sum(r.n_tokens for r in found) == sum(len((text or "").encode()) + 1 for _, text in rows)
    batches = Counter((r.bucket_tokens, r.batch) for r in found)
    assert all(bucket * size <= 2000 for (bucket, _), size in batches.items())
    assert len({(r.bucket_tokens, r.batch, r.slot) for r in found}) == len(found)


def test_main_text_leaves_furniture_out():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies. {long}</div><div id=content><h1>A  title</h1><p>Text &amp; more<br>next.<p>Open <b>bold</b> {words}
      <div class=ad>Buy</div><script>var x="<p>no</p>";</script><form><label>Name</label></form></div><aside>side</aside>
      <div class="comments"><p>Reader {long}</p></div><footer>&copy; me</footer></body></html>"""
    text = prose(80, 4)
    assert html_content.main_text(page.format(long=prose(200, 5), words=text)) == f"A title\nText & more next.\nOpen bold {text}"
    for odd in (None, "", "plain", "<", "<![if x]>a<![endif]>", "<p", "</b></p>", "<!doctype><p>", "&#0;&#xD800;&bogus;", "<ul>" * 3000):
        assert isinstance(html_content.main_text(odd), str)


@pytest.mark.parametrize("wrapper", [
    'div class="site-content no-sidebar"', 'div class="content has-sidebar"', 'div class="elementor-widget elementor-widget-text-editor"',
    'div class="widget"', "form"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_marked_wrappers_keep_their_article(wrapper, inner):
    text = prose(120, 6)
    page = (f"<body><nav>Home</nav><{wrapper}><{inner}><p>{text}</p><div class=share>Share</div></{inner}></{wrapper.split()[0]}>"
            f"<div class=comments><article class=comment><p>{prose(60, 7)}</p></article></div><form><p>Your name</p></form></body>")
    assert html_content.main_text(page) == text


def test_text_beside_the_main_part_stays():
    one, other = prose(150, 8), prose(100, 9)
    menu = "<ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul>"
    for page, expected in (
            (f"<h1>Title</h1><p>short lead</p><div>{one}</div>", f"Title\nshort lead\n{one}"),
            (f"<main><h1>Title</h1><article><p>{one}</p></article></main>", f"Title\n{one}"),
            (f"<article><p>{one}</p></article><article><p>{other}</p></article>", f"{one}\n{other}")):
        assert html_content.main_text(f"<body>{menu}{page}</body>") == expected


def test_sidebars_menus_and_lists():
    article, items = prose(80, 20), [prose(6, 21), prose(7, 22)]
    paragraphs = "".join(f"<p>{prose(60, seed)}</p>" for seed in (23, 24, 25))
    listed = "".join(f"<li>{item}</li>" for item in items)
    menu = "<a href=/>Home</a> <a href=/a>About us</a> <a href=/b>Contact</a>"
    assert html_content.main_text(f"<body><div><p>{article}</p></div><div class=sidebar>{paragraphs}</div></body>") == article
    assert html_content.main_text(f"<body><div>{menu}</div><div><p>{article}</p></div><ul>{listed}</ul></body>") == "\n".join([article, *items])
    assert html_content.main_text(f"<body><div>{menu}</div><p>{article}</p></body>") == article


def test_time_grows_with_unclosed_elements():
    def seconds(count):
        start = time.process_time()
        html_content.main_text("<div>some text " * count)
        return time.process_time() - start

    seconds(1_000)
    assert seconds(50_000) < 30 * seconds(5_000)


def test_secrets_match_their_patterns_and_formats_generalise(texts):
    draw = random.Random(9)
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(80)]  # made up, as all keys here
    rows = ODD + [(100 + i, f"{prose(5, i)} token = \"{key}\" {prose(5, i)}") for i, key in enumerate(keys[:70])]
    rows += [(200, f"see {keys[71][:20]} and thequickbrownfox1"), (201, "PassWord: abc12 secret=abcdef AKIA" + "Q7" * 9)]
    formats = credential_formats.learn_formats(texts(rows))
    found = {r.doc_id: [tuple(span) for span in r.spans] for r in credential_formats.find_secrets(texts(rows), formats).collect()}
    assert found[1] == found[2] == found[5] == []
    assert found[201] == [(0, 16, 29), (1, 30, 52)]
    assert found[200] == [(3, 4, 24)]
    assert all([kind for kind, _, _ in found[100 + i]] == [0, 2] for i in range(70))


def test_unseen_mixed_case_keys_are_found_and_ordinary_strings_are_not(texts):
    draw = random.Random(10)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(draw.choices(letters, k=32)) for _ in range(500)]  # made up for the test
    ordinary = ["internationalization", "4111111111111111", "www.example.com/a/long/path/to/some-page.html", "2024-01-01-12-30-59",
                "snake_case_names_like_this", "================", "----------------", "Donaudampfschifffahrtsgesellschaft", "x" * 5000]
    rows = ODD + [(100 + i, f"{prose(60, i)} {ordinary[i % len(ordinary)]} {prose(60, i + 1)}") for i in range(300)]
    rows += [(1000 + i, f"{prose(20, i)} token={key} {prose(20, i)}") for i, key in enumerate(keys[:300])]
    rows += [(2000 + i, f"see {key} {prose(20, i)}") for i, key in enumerate(keys[300:])]
    formats = credential_formats.learn_formats(texts(rows))
    found = {r.doc_id: [tuple(span) for span in r.spans] for r in credential_formats.find_secrets(texts(rows), formats).collect()}
    assert sum(found[2000 + i] == [(3, 4, 36)] for i in range(200)) >= 180
    assert {ordinary[i % len(ordinary)][:50] for i in range(300) if found[100 + i]} == set()


def test_personal_data_and_redaction(texts):
    rows = ODD + [(10, "1.2.3.4.5 a@b.c_d@e.f +1 (202) 555-0101, 4111 1111 1111 1111"), (11, "é😀 x@y.zz 999.1.2.3"), (12, "1 " * 30_000), (13, "9" * 50_000)]
    table = texts(rows)
    model = personal_data.fit_look_alikes(table)
    found = {r.doc_id: [(personal_data.KINDS[s.kind], s.start, s.end) for s in r.exact] for r in personal_data.find_personal_data(table, model).collect()}
    assert found[10] == [("email", 10, 15), ("email", 15, 21), ("ip", 0, 7), ("card", 41, 60), ("phone", 22, 39)]
    assert found[11] == [("email", 3, 9)] and found[12] == found[13] == found[1] == []
    clean = personal_data.redact_documents(table, model)
    assert clean.columns == table.columns
    assert {r.doc_id: r.text for r in clean.collect()}[11] == "é😀 [email] 999.1.2.3"


def test_trees_add_what_the_formats_miss(texts):
    draw = random.Random(11)
    digits = lambda count: "".join(draw.choices("0123456789", k=count))
    phone = lambda: f"({digits(3)}) 555-{digits(4)}"  # made up, as all data here
    rows = ODD + [(100 + i, f"{prose(9, i)} {what} {prose(9, i + 1)}") for i, what in enumerate(
        made for _ in range(200) for made in (f"+1 {phone()}", f"name{digits(2)}@example.com", digits(8), f"9{digits(15)}", f"{digits(4)} {digits(4)}"))]
    missed = [(5000 + i, f"see {phone()} {prose(9, i)}") for i in range(100)]
    missed += [(6000 + i, f"see jörg{i}@example.com, {prose(9, i)}") for i in range(100)]
    clean = [(7000 + i, f"order {digits(8)} of 2024-01-{i % 28 + 1:02d}. {prose(9, i)}") for i in range(100)]
    model = personal_data.fit_look_alikes(texts(rows))
    found = {r.doc_id: [(s.start, s.end) for s in r.added] for r in personal_data.find_personal_data(texts(rows + missed + clean), model).collect()}
    assert sum(found[5000 + i] == [(4, 18)] for i in range(100)) >= 90
    assert sum(found[6000 + i] == [(4, 4 + len(f"jörg{i}@example.com"))] for i in range(100)) >= 90
    assert sum(bool(found[7000 + i]) for i in range(100)) <= 2
    redacted = personal_data.redact_documents(texts(missed), model).where("doc_id = 6007").first().text
    assert redacted.startswith("see [personal], ")


def test_conversations_read_back():
    draw = random.Random(2)
    pieces = ["<", "[", "\\", "</s>", "<s>", "[INST]", "INST]", "|im_end|>", "<|im_end|>", "a", "\n"]
    for length in range(60):
        turns = [(draw.choice(["user", "assistant", "a\\\nb"]), "".join(draw.choices(pieces, k=6))) for _ in range(length)]
        found = chat_format.format_turns(turns)
        assert chat_format.read_turns(found.text) == turns and not found.rewrites_history
        assert [chat_format.unescape(found.text[low:high]) for low, high in found.loss] == [text for role, text in turns if role == "assistant"]
    assert chat_format.format_turns([("user", "a"), ("user", "b")], lambda turns: str(len(turns))).rewrites_history


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (None, 0, None, "x"), (1, 1, "assistant", "b")]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[1].n_turns, found[1].loss_chars) == (3, 2)
    assert found[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nb\nassistant\nb\n").hexdigest()
    assert found[None].n_turns == 1


def test_other_templates_in_blocks(spark):
    def count_turns(turns):  # writes the number of turns first, and so changes with each
        return f"{len(turns)}\n{chat_format.marked_turns(turns)}"

    def begin_once(turns):
        return "<begin>" + chat_format.marked_turns(turns)

    made_up = [(conv_id, turn, ("user", "assistant")[turn % 2], f"text {turn}") for conv_id, turns in ((1, 40), (2, 1)) for turn in range(turns)]
    table = spark.createDataFrame(made_up, "conv_id long, turn long, role string, text string")
    assert all(r.rewrites_history for r in conversation_digests(table, count_turns).collect())
    assert not any(r.rewrites_history for r in conversation_digests(table).collect())
    blocks = sorted((r for r in chat_format.format_blocks(table, begin_once).collect() if r.conv_id == 1), key=lambda r: r.block)
    assert "".join(r.formatted for r in blocks) == begin_once([(role, text) for conv_id, _, role, text in made_up if conv_id == 1])
    assert [r.formatted[s.start : s.end] for r in blocks for s in r.loss] == [f"text {turn}" for turn in range(1, 40, 2)]


def test_long_conversations_are_never_one_row(spark):
    made_up = [(conv_id, turn, ("user", "assistant", None)[turn % 3], f"</s> {turn}") for conv_id, turns in ((1, 3_000), (None, 500), (2, 5)) for turn in range(turns)]
    table = spark.createDataFrame(made_up[::-1], "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r for r in chat_format.format_conversations(table).collect()}
    blocks = chat_format.format_blocks(table).collect()
    assert max(r.formatted.count(chat_format.START) for r in blocks) == chat_format.BLOCK_TURNS
    digests = {r.conv_id: r for r in conversation_digests(table).collect()}
    for conv_id, row in whole.items():
        mine = sorted((r for r in blocks if r.conv_id == conv_id), key=lambda r: r.block)
        assert "".join(r.formatted for r in mine) == row.formatted
        learned = [r.formatted[span.start : span.end] for r in mine for span in r.loss]
        assert learned == [row.formatted[span.start : span.end] for span in row.loss]
        assert digests[conv_id].loss_sha256 == hashlib.sha256(chat_format.unescape("".join(learned)).encode()).hexdigest()
    assert "CollectList" not in (plan := conversation_digests(table)._jdf.queryExecution().toString()) and "collect_list" not in plan


def test_near_duplicates_join_edited_copies_only(texts):
    base = [prose(300, seed) for seed in range(6)]

    def edited(text, every):
        return " ".join("new" if at % every == 3 else word for at, word in enumerate(text.split()))

    shared = prose(120, 99)  # a passage that many unlike texts have in common
    rows = ODD + [(100 + i, text) for i, text in enumerate(base)] + [(200 + i, edited(text, 150)) for i, text in enumerate(base)]
    rows += [(300, edited(base[0], 9)), (301, " ".join(reversed(base[1].split())))] + [(400 + i, f"{shared} {prose(60, 500 + i)}") for i in range(30)]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(texts(rows)).collect()}
    assert all(found[200 + i] == 100 + i for i in range(6))
    assert found[300] == 300 and found[301] == 301 and found[3] == found[2] == 1 and found[4] == 4
    assert all(found[400 + i] == 400 + i for i in range(30))
    kept = near_duplicates.keep_one_of_each_class(texts(rows))
    assert kept.columns == texts(rows).columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(set(found.values()))


def test_text_statistics_and_outliers(texts):
    repeated = "one two three four five six seven eight nine"
    rows = ODD + [(100 + i, prose(80 + i, i)) for i in range(200)] + [(900, f"{repeated}\n{repeated}\n \nx"), (901, " ".join(f"{w}%%%" for w in prose(90, 7).split()))]
    found = {r.doc_id: r for r in quality_rules.judge_documents(texts(rows)).collect()}
    assert tuple(found[900])[1:6] == (19, 2 * 36 + 1, 0, 1, 18)
    assert not found[1].kept and not found[900].kept and not found[901].kept and not found[901].base_failed
    assert all(found[100 + i].kept for i in range(200))


def test_small_groups_are_judged_by_wider_ones(texts):
    def junk(seed):
        return " ".join(f"{word}%%%" for word in prose(90, seed).split())

    rows = [(i, prose(80 + i % 90, i)) for i in range(300)] + [(300 + i, junk(i)) for i in range(60)]
    rows += [(400 + i, prose(90, 400 + i)) for i in range(9)] + [(500, junk(500)), (501, "short")]
    table = texts(rows).withColumns({
        "source": F.when(F.col("doc_id").between(300, 399), "small").otherwise("web"),
        "lang": F.when(F.col("doc_id") >= 400, "de").otherwise("en")})
    found = {r.doc_id: r for r in quality_rules.judge_documents(table).collect()}
    assert all(r.distance is not None for r in found.values())
    assert {i for i, r in found.items() if r.kept} == {*range(300), *range(400, 409)}
    few = quality_rules.judge_documents(table.where("doc_id >= 400")).collect()
    assert len(few) == 11 and all(r.distance is not None for r in few)


def test_quality_scores_on_held_out_texts(texts, spark):
    rows = [(i, prose(60, i) if i % 3 else " ".join(f"{word}$$$" for word in prose(60, i).split())) for i in range(1, 300)]
    table = texts(rows + [(None, None)])
    labels = spark.createDataFrame([(i, int(bool(i % 3))) for i, _ in rows if i % 2] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_classifier.fit_quality_model(table, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score_documents(table, model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 3) for i, _ in rows if not i % 2)
    assert 0 <= scores[None] <= 1 and quality_classifier.keep_good_documents(table, model).columns == table.columns
    assert quality_classifier.fit_quality_model(table, labels.limit(0)).bias == 0


@pytest.mark.parametrize("slice_words", [2_000_000, 20])
def test_benchmark_overlap_matches_brute_force(texts, spark, slice_words):
    items = [(1, prose(30, 70)), (2, "Short one"), (3, None), (None, prose(12, 71)), (2, prose(15, 72)), (4, "...")]
    rows = ODD + [(10, f"{prose(9, 1)} {items[0][1].upper()}! x"), (11, "a short-one here"), (12, f"{items[3][1]}"), (13, " ".join(items[0][1].split()[:9]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r.item_ids) for r in benchmark_overlap.benchmark_overlap(texts(rows), bench, slice_words).collect()}
    assert found[10] == (30, [1]) and found[11] == (2, [2]) and found[12] == (12, []) and found[13] == (0, []) and found[1] == (0, [])
    kept = benchmark_overlap.remove_benchmark_documents(texts(rows), bench, slice_words)
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {10, 11, 12}


def test_empty_tables(texts, spark):
    none, bench = texts([(1, "x")]).limit(0), spark.createDataFrame([], "item_id long, text string")
    model = interpolated_lm.fit_interpolated_model(none.selectExpr("text", "false AS held"))
    results = [
        interpolated_lm.score_texts(none, model), near_duplicates.near_duplicate_classes(none), quality_rules.judge_documents(none),
        benchmark_overlap.benchmark_overlap(none, bench), length_buckets.pack_documents(none, F.length("text")),
        personal_data.find_personal_data(none, personal_data.fit_look_alikes(none)),
        credential_formats.find_secrets(none, credential_formats.learn_formats(none)),
    ]
    assert all(table.count() == 0 for table in results)
    assert zlib.crc32(b"1") % 10 == spark.range(1, 2).select((F.crc32(F.col("id").cast("string")) % 10).alias("fold")).first().fold
