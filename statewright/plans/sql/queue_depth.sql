SELECT count(*) AS depth FROM refresh_queue
