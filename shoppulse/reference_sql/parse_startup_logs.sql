WITH {{launches}}
SELECT * FROM launches
