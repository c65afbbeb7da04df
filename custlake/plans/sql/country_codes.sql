-- Country codes and the lower-case spellings that stand for them.
SELECT code, unnest(spellings) AS spelling
FROM (VALUES
    ('US', ['united states', 'usa', 'u.s.a.', 'u.s.', 'us']),
    ('UK', ['united kingdom', 'great britain', 'uk']),
    ('CA', ['canada', 'ca']),
    ('AU', ['australia', 'au']),
    ('DE', ['germany', 'deutschland', 'de']),
    ('FR', ['france', 'fr']),
    ('IN', ['india', 'in']),
    ('JP', ['japan', 'jp']),
    ('BR', ['brazil', 'br']),
    ('CN', ['china', 'cn']),
    ('SG', ['singapore', 'sg'])
) AS listed(code, spellings)
