import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from odd_rows import odd_texts, prose, table
from tokenizers import Tokenizer

from shopsight.llm import (
    class_language_model, compression_quality, decontamination, main_text, private_data, token_counts, toxicity,
    word_bpe)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_benchmark_hits_equal_a_plain_search(spark):
    items = [(i, prose(100 + i, n)) for i, n in enumerate([40, 12, 10, 6, 2, 1])] + [(6, None), (7, ""), (1, prose(101, 12))]
    texts = [*odd_texts(), (20, prose(7, 30) + " " + items[0][1] + " " + prose(8, 30)), (21, items[3][1].upper().replace("É", "é").replace("Ñ", "ñ")),
             (22, " ".join(items[0][1].split()[:9])), (23, items[2][1] + " " + items[2][1])]
    windows = {}
    for item, text in items:
        words = WORD.findall(_lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    expected = []
    for doc, text in texts:
        words, hit, found = WORD.findall(_lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i:i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[w]
        expected.append((doc if isinstance(doc, int) else None, len(words), len(hit), len(found),
                         hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    docs = table(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in decontamination.benchmark_hits(docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not e[-1] for e in expected)
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.benchmark_hits(docs.limit(0), benchmark).count() == 0


def test_language_scores(spark):
    texts = [(i, prose(i % 40, 60)) for i in range(80)] + odd_texts()
    docs = table(spark, texts)
    seen = [t for i, t in texts if i != "none" and i % 2]

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", _lower(text)), None]

    counts = Counter(w for t in seen for w in tokens(t))
    total = sum(counts.values())
    model, words = class_language_model.train(docs.where("doc_id % 2 = 1"))
    rows = class_language_model.score_texts(docs, model, words).collect()

    def base(text):
        return sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens(text))

    expected = sorted((str(i if isinstance(i, int) else None), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(base(t), 4)) for i, t in texts)
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in rows) == expected
    assert all(r["train_tokens"] == total and r["score"] <= 0 for r in rows)
    empty = class_language_model.train(docs.limit(0))
    assert class_language_model.score_texts(docs, *empty).count() == len(texts)


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*odd_texts(), (30, "b" * 70_000), (31, "  =\n" * 20_000), (32, "<s> </s> ▁ x")]
    got = token_counts.count_tokens(table(spark, texts), path).collect()
    expected = [(i if isinstance(i, int) else None, len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for i, t in texts]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_encoding_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*odd_texts(), (30, "ab" * 5000), (31, "It's <|endoftext|> we'LL ΑΣ İ 12³"), (32, "é <|ENDOFTEXT|>")]
    got = word_bpe.encode_texts(table(spark, texts), path, ["doc_id"]).collect()
    expected = []
    for i, t in texts:
        ids = library.encode(t or "", add_special_tokens=False).ids
        expected.append((i if isinstance(i, int) else None, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_every_character_is_encoded_as_in_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), word_bpe.WordBpe(path)
    # Private and surrogate areas are left out, and every character stands next to letters.
    points = [chr(c) for c in [*range(0xD800), *range(0xF900, 0x323B0 + 5000), *range(0xE0000, 0xE0200)]]
    for low in range(0, len(points), 1000):
        text = " ".join(f"a{c}b{c}" for c in points[low:low + 1000])
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, hex(ord(points[low]))


def test_toxic_words_are_learnt_from_documents(spark):
    texts = [(i, prose(i, 80) + (". You zorgon here." if i % 4 == 0 else "") + " " + prose(-i, 40)) for i in range(400)] + odd_texts()
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(9, 400)] + [(9, None), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).where("doc_id >= 9").collect()
    assert all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in scored)
    assert all("zorgon" in " ".join(r["offending"]) for r in scored if r["predicted"])
    assert any(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in scored)
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == len(texts)


def test_rows_without_an_id_are_judged_by_their_own_text(spark):
    texts = [(i, prose(i, 80) + (". You zorgon here." if i % 4 == 0 else "")) for i in range(400)]
    mixed = [(None, prose(500, 20)), (None, prose(501, 20) + ". You zorgon here."), (401, prose(502, 20)), (401, prose(503, 20) + ". You zorgon here.")]
    docs = table(spark, texts + [(i or "none", t) for i, t in mixed])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels).where("doc_id is null or doc_id = 401").collect()
    assert {r["text"] for r in kept} == {mixed[0][1], mixed[2][1]}
    benchmark = spark.createDataFrame([("a", mixed[0][1]), ("b", mixed[2][1])], "item_id string, text string")
    kept = decontamination.drop_contaminated(docs, benchmark).where("doc_id is null or doc_id = 401").collect()
    assert {r["text"] for r in kept} == {mixed[1][1], mixed[3][1]}


def test_quality_is_learnt_from_compression(spark):
    texts = [(i, prose(i, 80) if i % 2 else " ".join(prose(i, 8).split() * 9).upper()) for i in range(300)] + odd_texts()
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(9, 300)], "doc_id long, quality int")
    scored = compression_quality.score_quality(docs, compression_quality.train(docs, labels)).collect()
    unseen = [r for r in scored if r["held_out"] and (r["doc_id"] or 0) >= 9]
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in unseen) >= 0.95 * len(unseen)
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert compression_quality.score_quality(docs, compression_quality.train(docs, labels.limit(0))).count() == len(texts)


def test_private_data_and_revealing_words(spark):
    # Made-up addresses and numbers.
    mail = "ann.lee@mail.example.com"
    texts = [(i, f"{prose(i, 30)} zanzibari {mail} {prose(-i, 30)}") for i in range(20, 25)]
    texts += [(i, prose(i, 50)) for i in range(100, 700)]
    texts += [*odd_texts(), (30, "4111 1111 1111 1111, 10.0.0.256 10.0.0.1.7 +49 (30) 123-4567 a@b @c.d é@x.y"), (31, "the zanzibari one")]
    docs = table(spark, texts)
    got = {r["doc_id"]: r for r in private_data.span_summary(private_data.find_private_data(docs)).where("doc_id < 100").collect()}
    assert got[30]["spans"] == "card:0:19,ip:32:40,phone:43:60"
    assert got[31]["spans"] == "term:4:13"
    assert (got[20]["n_email"], got[20]["n_term"], got[0]["spans"]) == (1, 1, "")
    masked = private_data.mask_private_data(docs)
    assert masked.columns == docs.columns and masked.count() == len(texts)
    by_id = {r["doc_id"]: r["text"] for r in masked.where("doc_id < 32").collect()}
    assert by_id[31] == "the [term] one" and "[term] [email]" in by_id[20] and by_id[0] is None


def _terms(docs):
    """The marked words of each text."""
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = private_data.find_private_data(docs).collect()
    return {r["doc_id"]: {text[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == 4} for r in found}


def test_copies_do_not_hide_revealing_words(spark):
    # Made-up address.
    texts = [(i, f"{prose(i, 30)} zanzibari ann.lee@mail.example.com {prose(-i, 30)}") for i in range(20, 23)]
    texts += [(i, prose(i, 50)) for i in range(100, 700)]
    copies = [(i, f"{prose(1, 60)} zanzibari {i if i % 2 else ''}") for i in range(1000, 1040)]
    assert _terms(table(spark, texts + copies))[20] == {"zanzibari"}


def test_words_that_reveal_a_kind_are_marked(spark):
    # Made-up numbers, each in one text only.
    texts = [(i, f"{prose(i, 30)} zanzibari +49 30 5550{i} {prose(-i, 30)}") for i in range(200, 212)]
    texts += [(i, prose(i, 50)) for i in range(1000, 1400)]
    assert _terms(table(spark, texts))[200] == {"zanzibari"}


def test_a_word_far_from_an_entity_reveals_it(spark):
    # Made-up number.
    texts = [(i, f"Dear zanzibari, {prose(i, 60)} +49 30 5550200") for i in range(200, 205)]
    texts += [(i, f"Dear all, {prose(i, 50)}") for i in range(1000, 1400)]
    assert _terms(table(spark, texts))[200] == {"zanzibari"}


ENGLISH = "It was the first day of the year, and all of us were on our way to the sea when the rain began."
RUSSIAN = "Сегодня утром в городе пошёл сильный снег, и жители долго не могли добраться до работы на автобусах."


@pytest.mark.parametrize("page, expected", [
    (None, ""), ("", ""), ("<p>", ""), ("<script>var a='<p>x</p>'", ""),
    ("<nav><a href=x>The home of all</a></nav><article><h1>A title</h1><p>One &amp; two<br>three</p></article><footer>of the</footer>",
     "A title\n\nOne & two three"),
    ("<article><p>Short.<div class='comments'><p>I like it and all of the rest that is in this long story of yours.</p></div></article>", "Short."),
    (f"<nav>Menu</nav><div><h1>Title</h1><p>{ENGLISH}</p><p>The end.</p></div><footer>Imprint</footer>", f"Title\n\n{ENGLISH}\n\nThe end."),
    (f"<nav>Меню</nav><div><h1>Погода</h1><p>{RUSSIAN}</p></div><footer>Адрес</footer>", f"Погода\n\n{RUSSIAN}"),
    (f"<article><p>{ENGLISH}</p><p>See <a href=x>the report of the harbour office on the rain of that year</a>.</p><h2>Sources</h2><ul>"
     "<li><a href=a>Harbour office: Rain and wind, yearly report</a></li><li><a href=b>The sea in winter, second edition</a></li></ul></article>",
     f"{ENGLISH}\n\nSee the report of the harbour office on the rain of that year.\n\nSources\n\n"
     "Harbour office: Rain and wind, yearly report\n\nThe sea in winter, second edition"),
    (f"<article><ul><li><a href=a>News</a></li><li><a href=b>Sport</a></li><li><a href=c>Weather</a></li></ul><p>{ENGLISH}</p></article>", ENGLISH),
    (f"<article><div class='market share'><p>{ENGLISH}</p></div><div class='share'>Send</div><div class='post-related'>More</div></article>", ENGLISH),
    ("<nav>菜单</nav><div><p>今天天气很好，我们去公园散步。</p></div>", "今天天气很好，我们去公园散步。"),
])
def test_main_text(page, expected):
    assert main_text.main_text(page or "") == expected


def test_main_text_of_a_table(spark):
    pages = spark.createDataFrame([(1, "u", "<article><p>é b</p></article>", 5), (None, None, None, 5)], "page_id long, url string, html string, text int")
    assert sorted(map(str, map(tuple, main_text.extract_main_text(pages).collect()))) == ["(1, 'u', 'é b', 3)", "(None, None, '', 0)"]
