WITH cut AS (
    SELECT id, sn, [lower(word) FOR word IN regexp_extract_all(lds_data, '[A-Za-z0-9]+')] AS w
    FROM event_documents WHERE source = 'stored'
)
SELECT id, sn, len(w)::INTEGER AS words, len([word FOR word IN w IF word IN ('chip', 'detector')])::INTEGER AS matches,
       list_bool_or([w[i] = 'chip' AND w[i + 1] = 'detector' FOR i IN range(1, len(w))]) AS phrase
FROM cut
WHERE list_contains(w, 'chip') AND list_contains(w, 'detector')
