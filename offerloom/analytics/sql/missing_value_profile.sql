select column_name, missing, 100 * missing / (select count(*) from offer_catalog) as "percent",
       (row_number() over (order by missing desc, column_name))::int as rank
from (select count(*) - count(columns(*)) from offer_catalog) unpivot (missing for column_name in (columns(*)))
