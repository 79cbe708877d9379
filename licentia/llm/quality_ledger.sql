WITH cut AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), single_words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut
), windows AS (
    SELECT row_id, place, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM single_words
), repeated_windows AS (
    SELECT row_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + shift) AS words_covered FROM repeated_windows, range(5) AS shifts(shift) GROUP BY row_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(words_covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[0-9]')) AS n_digits,
        len(regexp_extract_all(body, '[.!?。]+')) AS n_sentence_ends
    FROM cut LEFT JOIN covered USING (row_id)
), judged AS (
    SELECT *, [
        n_words < 10, 100 * n_repeat_words > 20 * n_words, 100 * n_symbols > 25 * n_words,
        100 * n_capitals > 40 * word_chars, 100 * n_dup_lines > 30 * n_lines, word_chars < 3 * n_words,
        word_chars > 10 * n_words, 100 * n_digits > 25 * word_chars, 100 * (n_sentence_ends + 1) < n_words
    ]::BIGINT[] AS failed
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    list_sum(failed[1:2]) > 0 AS base_failed,
    list_sum(failed[1:4]) = 0 AND list_sum(failed[5:9]) <= 1 AS kept,
    n_lines, n_capitals, n_digits, n_sentence_ends,
    list_sum([failed[place + 1] << place FOR place IN range(9)])::BIGINT AS failure_bits,
    2 AS policy_version
FROM judged
