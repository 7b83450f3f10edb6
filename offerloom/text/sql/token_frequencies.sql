select coalesce(lemma, word) as token, count(*) as occurrences, count(distinct id) as offers,
       row_number() over (order by occurrences desc, token) as rank
from {{description_words}} left join {{lemmas}} using (word)
group by token
