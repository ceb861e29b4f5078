"""DuckDB SQL equivalents of the text queries."""

from citytally.functions.sql import TEXT_SPACE, trim_sql

_CORPUS_CTE = rf"""
WITH lines AS (
    SELECT rtrim(unnest(regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')), E'\r\n')
        AS line
    FROM documents
), tokens AS (
    SELECT 'space' AS tokenizer, unnest(string_split({trim_sql("line")}, ' ')) AS word FROM lines
    UNION ALL
    SELECT 'regex', lower(unnest(regexp_extract_all(text, '[\pL\pN_'']+'))) FROM documents
    UNION ALL
    SELECT 'whitespace', lower(unnest(regexp_extract_all(text, '[^{TEXT_SPACE}]+'))) FROM documents
), counts AS (
    SELECT tokenizer, word, count(*) AS occurrences FROM tokens WHERE word <> '' GROUP BY ALL
)"""

_PROSE_CTE = r"""
WITH sentences AS (
    SELECT business_id, generate_subscripts(pieces, 1)::INT AS sentence_no,
        regexp_extract_all(unnest(pieces), '[\pL\pN_]+') AS tokens
    FROM (SELECT business_id, string_split(about, '.') AS pieces FROM business_blurbs)
), words AS (
    SELECT business_id, sentence_no, generate_subscripts(tokens, 1)::INT AS word_no,
        unnest(tokens) AS word
    FROM sentences
), marked AS (
    SELECT *, lower(word) IN ('the', 'of', 'when', 'in') AS is_stopword,
        regexp_matches(word, '^\p{Lu}') AND NOT is_stopword AS is_name
    FROM words
), sequences AS (
    SELECT *, count(*) FILTER (NOT is_name AND NOT is_stopword)
        OVER (PARTITION BY business_id, sentence_no ORDER BY word_no) AS sequence
    FROM marked
), trimmed AS (
    SELECT * FROM sequences
    WINDOW whole AS (PARTITION BY business_id, sentence_no, sequence)
    QUALIFY word_no BETWEEN min(word_no) FILTER (is_name) OVER whole
        AND max(word_no) FILTER (is_name) OVER whole
), keywords AS (
    SELECT
        business_id,
        (row_number() OVER (PARTITION BY business_id ORDER BY sentence_no, sequence))::INT AS place,
        string_agg(word, ' ' ORDER BY word_no) AS keyword
    FROM trimmed GROUP BY business_id, sentence_no, sequence HAVING count(*) > 1
)"""

WORD_COUNT = f"""{_CORPUS_CTE}
SELECT word, occurrences FROM counts WHERE tokenizer = 'whitespace'
"""

WORD_COUNT_REGEX = f"""{_CORPUS_CTE}
SELECT word, occurrences FROM counts WHERE tokenizer = 'regex'
"""

WORD_COUNT_SPACES = f"""{_CORPUS_CTE}
SELECT word, occurrences FROM counts WHERE tokenizer = 'space'
"""

TOP_WORDS = f"""{_CORPUS_CTE}
SELECT
    tokenizer,
    (row_number() OVER (PARTITION BY tokenizer ORDER BY occurrences DESC, word))::INT AS place,
    word,
    occurrences
FROM counts QUALIFY place <= if(tokenizer = 'whitespace', 3, 10)
"""

MOST_USED_WORD = f"""{_CORPUS_CTE}
SELECT occurrences, word FROM counts WHERE tokenizer = 'regex'
ORDER BY occurrences DESC, word DESC LIMIT 1
"""

TEXT_STATS = f"""{_CORPUS_CTE}
SELECT
    coalesce(sum(length(line)), 0)::BIGINT AS char_count,
    (SELECT count(*) FROM tokens WHERE tokenizer = 'whitespace') AS word_count,
    count(*) AS line_count
FROM lines
"""

SENTENCE_TOKENS = f"""{_PROSE_CTE}
SELECT * FROM words
"""

KEYWORDS = f"""{_PROSE_CTE}
SELECT * FROM keywords
"""

KEYWORDS_WITH_TRAILING_STOPWORDS = f"""{_PROSE_CTE}, from_first_name AS (
    SELECT * FROM sequences
    QUALIFY bool_or(is_name) OVER (PARTITION BY business_id, sentence_no, sequence ORDER BY word_no)
)
SELECT
    business_id,
    (row_number() OVER (PARTITION BY business_id ORDER BY sentence_no, sequence))::INT AS place,
    string_agg(word, ' ' ORDER BY word_no) AS keyword
FROM from_first_name GROUP BY business_id, sentence_no, sequence HAVING count(*) > 1
"""

TOP_KEYWORDS = f"""{_PROSE_CTE}
SELECT
    (row_number() OVER (ORDER BY count(DISTINCT business_id) DESC, keyword))::INT AS place,
    keyword,
    count(DISTINCT business_id) AS businesses,
    count(*) AS occurrences
FROM keywords GROUP BY keyword ORDER BY 1 LIMIT 100
"""

WORD_DIFFERENCE = """
SELECT
    business_id,
    [word FOR word IN words IF word <> '' AND NOT list_contains(earlier, lower(word))] AS new_words
FROM (
    SELECT business_id, string_split(coalesce(about, ''), ' ') AS words,
        string_split(lower(coalesce(earlier_about, '')), ' ') AS earlier
    FROM business_blurbs
)
"""

WORD_DIFFERENCE_EXACT_CASE = """
SELECT
    business_id,
    [word FOR word IN words IF word <> '' AND NOT list_contains(earlier, word)] AS new_words
FROM (
    SELECT business_id, string_split(coalesce(about, ''), ' ') AS words,
        string_split(coalesce(earlier_about, ''), ' ') AS earlier
    FROM business_blurbs
)
"""
