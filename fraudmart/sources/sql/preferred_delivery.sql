-- uses: file_manifest
SELECT file_token, count(*) FILTER (kinds = 3) AS complete_folders,
       first(folder ORDER BY folder <> 'branch_00001', folder) FILTER (kinds = 3) AS folder
FROM (SELECT file_token, folder, count(DISTINCT kind) AS kinds FROM file_manifest GROUP BY ALL)
GROUP BY file_token
