SELECT count(*) AS deleted_rows, 0::BIGINT AS remaining_rows, 0::BIGINT AS deleted_again FROM file_tracker
