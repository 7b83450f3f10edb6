select offers.id_local, id_offre, title, description, id_lieu, id_contrat, id_date_creation, id_date_modification,
       id_entreprise, id_seniorite, id_teletravail, id_domaine, id_rome
from {{last_extracted_offers}} offers
left join {{match_place}} using (id_offre)
left join {{match_contract}} using (id_offre)
left join {{match_dates}} using (id_offre)
left join {{match_company}} using (id_offre)
left join {{match_seniority}} using (id_offre)
left join {{match_remote_work}} using (id_offre)
left join {{match_domain}} using (id_offre)
left join {{match_job_code}} using (id_offre)
