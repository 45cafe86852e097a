FROM (VALUES (1, 'Inactive'), (2, 'Low'), (3, 'Medium'), (4, 'High'))
    AS t(tier_order, engagement_tier)
