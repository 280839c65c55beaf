-- Item-grain sales fact over all statuses.
SELECT * FROM fact
