-- The codes that the meters report, and what they stand for.
SELECT dimension, code::BIGINT AS code, description
FROM (VALUES
    ('rate_code', 1, 'Standard rate'),
    ('rate_code', 2, 'JFK'),
    ('rate_code', 3, 'Newark'),
    ('rate_code', 4, 'Nassau or Westchester'),
    ('rate_code', 5, 'Negotiated fare'),
    ('rate_code', 6, 'Group ride'),
    ('rate_code', 99, 'Unknown'),
    ('payment_type', 1, 'Credit card'),
    ('payment_type', 2, 'Cash'),
    ('payment_type', 3, 'No charge'),
    ('payment_type', 4, 'Dispute'),
    ('payment_type', 5, 'Unknown'),
    ('payment_type', 6, 'Voided trip'),
    ('vendor', 1, 'Creative Mobile Technologies'),
    ('vendor', 2, 'VeriFone')
) AS codes (dimension, code, description)
