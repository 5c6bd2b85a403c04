-- uses: requests, serving
SELECT lookup_id, serving.*
FROM requests JOIN serving
    ON requests.url = serving.url AND event_date BETWEEN date_from AND date_to
