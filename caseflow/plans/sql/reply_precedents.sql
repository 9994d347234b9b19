-- reply_precedents: every open letter against every answered one of its agency and subject.
WITH letters AS (
  SELECT *, list_distinct(list_filter(regexp_split_to_array(lower(prompt), '[^\p{L}\p{M}]+'), lambda w: length(w) >= 4)) AS words
  FROM (SELECT DISTINCT nome_orgao, assunto, prompt, completion FROM trusted WHERE nome_orgao IS NOT NULL AND prompt IS NOT NULL AND assunto <> '')
), pairs AS (
  SELECT o.nome_orgao, o.assunto, o.prompt, p.prompt AS precedent_prompt, p.completion AS precedent_reply,
    len(list_intersect(o.words, p.words)) AS shared, len(o.words) + len(p.words) AS both_words
  FROM letters AS o JOIN letters AS p ON o.nome_orgao = p.nome_orgao AND o.assunto = p.assunto
  WHERE o.completion IS NULL AND p.completion IS NOT NULL
)
SELECT nome_orgao, assunto, prompt,
  CAST(row_number() OVER (PARTITION BY nome_orgao, assunto, prompt ORDER BY shared / (both_words - shared) DESC, precedent_prompt, precedent_reply) AS INTEGER) AS rank,
  precedent_prompt, precedent_reply, shared / (both_words - shared) AS similarity
FROM pairs WHERE shared > 0
QUALIFY rank <= 3
