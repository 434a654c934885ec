SELECT film_id, title FROM films
