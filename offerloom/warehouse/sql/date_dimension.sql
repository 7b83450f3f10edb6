with years as (
    select min(year(date_extraction at time zone 'UTC')) - 1 as first_year,
           max(year(date_extraction at time zone 'UTC')) as last_year
    from raw_offre
)
select id_date, if(month(id_date) <= 6, 1, 2) as semestre, month(id_date)::int as mois, day(id_date)::int as jour,
       ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre', 'Octobre', 'Novembre',
        'Décembre'][month(id_date)] as mois_nom,
       ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(id_date)] as jour_semaine,
       isodow(id_date) >= 6 as week_end
from (select unnest(generate_series(make_date(first_year, 1, 1), make_date(last_year, 12, 31), interval 1 day))::date
    as id_date
      from years)
