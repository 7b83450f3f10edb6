select id_offre, id_local,
       coalesce(created.id_date, date '1900-01-01') as id_date_creation,
       coalesce(updated.id_date, date '1900-01-01') as id_date_modification
from raw_offre
left join {{date_dimension}} created on created.id_date = (date_created at time zone 'UTC')::date
left join {{date_dimension}} updated on updated.id_date = (date_updated at time zone 'UTC')::date
