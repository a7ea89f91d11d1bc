-- Labelled descriptions whose category is one of the nine names exactly, labelled in model order.
SELECT description,
       CAST(list_position(['Food', 'Personal & Miscellaneous', 'Savings & Investments', 'Entertainment',
                           'Education', 'Living Expenses', 'Transportation', 'Healthcare', 'Travel'],
                          category) - 1 AS INTEGER) AS label
FROM labelled_descriptions
WHERE category IN ('Food', 'Personal & Miscellaneous', 'Savings & Investments', 'Entertainment',
                   'Education', 'Living Expenses', 'Transportation', 'Healthcare', 'Travel')
