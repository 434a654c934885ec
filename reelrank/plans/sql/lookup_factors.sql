SELECT film_id AS id, features FROM film_factors
