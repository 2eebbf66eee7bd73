SELECT tag, count, rank FROM ranking WHERE rank <= 30
