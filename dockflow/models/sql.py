"""Plain DuckDB SQL implementations of the closed-form models, not optimised for scale."""

from dockflow.plans.catalogue.sql import CURRENT_PRODUCTS
from dockflow.plans.performance.sql import FAMILY_GAPS

FAMILY_HANDLING_FIT = f"""
SELECT family_name, count(*) AS gaps,
       if(count(DISTINCT qtt_chek) > 1, regr_intercept(seconds, qtt_chek), NULL) AS fixed_seconds,
       if(count(DISTINCT qtt_chek) > 1, regr_slope(seconds, qtt_chek), NULL) AS seconds_per_unit
FROM ({FAMILY_GAPS}) WHERE seconds < 3600 AND qtt_chek > 0 GROUP BY family_name
"""

CO_RECEIVED_FAMILIES = f"""
WITH contents AS (
    SELECT DISTINCT rec_load_id, family_name AS name
    FROM load_verification JOIN ({CURRENT_PRODUCTS}) USING (prod_id)
    WHERE rec_load_id IS NOT NULL AND family_name IS NOT NULL
), members AS (
    SELECT *, count(DISTINCT rec_load_id) OVER () AS baskets,
           count(*) OVER (PARTITION BY name) / baskets AS share
    FROM contents
), combinations AS (
    SELECT [a.name, b.name] AS families, a.baskets, a.share * b.share AS by_chance
    FROM members a JOIN members b USING (rec_load_id) WHERE a.name < b.name
    UNION ALL
    SELECT [a.name, b.name, c.name], a.baskets, a.share * b.share * c.share
    FROM members a JOIN members b USING (rec_load_id) JOIN members c USING (rec_load_id)
    WHERE a.name < b.name AND b.name < c.name
)
SELECT families, count(*) AS loads, loads / baskets AS support, support / by_chance AS lift
FROM combinations GROUP BY families, baskets, by_chance HAVING loads >= 2 AND 100 * loads >= baskets
"""
