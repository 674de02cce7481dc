-- English names of the two categories that the translation table is known to lack.
SELECT * FROM (VALUES
    ('pc_gamer', 'pc_gamer'),
    ('portateis_cozinha_e_preparadores_de_alimentos', 'portable_kitchen_food_preparers')
) AS overrides(category, override)
