-- uses: database_change_log
SELECT instance_id, run_id,
       row_number() OVER (
           PARTITION BY instance_id
           ORDER BY run_id, permission_change, lower(rtrim(principal_name, ' ')), lower(rtrim(database_name, ' ')),
                    lower(rtrim(permission_name, ' ')), lower(rtrim(login_name, ' ')),
                    lower(rtrim(permission_type, ' '))
       ) AS id,
       '<td align=left>' || permission_change
       || '</td><td align=center>' || strftime(discover_change_date, '%Y-%m-%d %H:%M:%S')
       || '</td><td align=right>'
       || coalesce(principal_name, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
       || '</td><td align=center>'
       || coalesce(login_name, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
       || '</td><td align=left>'
       || coalesce(database_name, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
       || '</td><td align=left>'
       || coalesce(permission_name, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
       || '</td><td align=left>'
       || coalesce(permission_type, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
       || '</td>' AS cells
FROM database_change_log
