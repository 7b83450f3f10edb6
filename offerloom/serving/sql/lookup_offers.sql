select request_id, id is not null as found, id, offers.id_local, title, type_contrat, ville, code_rome, nom_entreprise
from (from api_requests where verb = 'GET') asked
left join offer_catalog offers on if(offer_id is null, offers.id_local = asked.id_local, id = offer_id)
qualify row_number() over (partition by request_id order by id desc) = 1
