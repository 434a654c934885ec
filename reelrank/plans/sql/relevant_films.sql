SELECT member_id, list_sort(list(DISTINCT film_id)) AS films FROM film_ratings GROUP BY member_id
