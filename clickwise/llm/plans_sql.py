"""DuckDB reference queries for the parts of the ``plans`` results that can be expressed in SQL."""

_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

# Compute the CRC-32 of the id string bit by bit, since DuckDB has no built-in function for it.
_ID_BITS = "flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')])"
_ID_CRC32 = f"""xor(4294967295, list_reduce(list_prepend(4294967295, {_ID_BITS}),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384)))"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY {_LOWERCASE_TEXT_SQL})"""

QUALITY_BASE_COUNTS = f"""
WITH parts AS (
    SELECT doc_id, {_TEXT_SQL} AS text, regexp_extract_all({_TEXT_SQL}, {_WORD_PATTERN}) AS words,
        [line FOR line IN split({_TEXT_SQL}, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS phrase
    FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)"""

ADD_ONE_UNIGRAM_SCORES = f"""
WITH texts AS (SELECT doc_id, text, {_ID_CRC32} % 7 = 2 AS held_out FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) || [' end']) AS token FROM texts),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
    (SELECT sum(uses) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (SELECT sum(uses) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""
