WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(rule, host_like, path_like, verdict, by_site) AS (
    VALUES ('net/', 'net', '/%', 'block', true),
           ('example.net/en/', 'example.net', '/en/%', 'allow', true),
           ('example.com/de/', 'example.com', '/de/%', 'block', true),
           ('org/fr/', 'org', '/fr/%', 'allow', true),
           ('casino.*', 'casino.%', '%', 'block', false),
           ('poker.*', 'poker.%', '%', 'block', false),
           ('*/wp-admin/', '%', '/wp-admin/%', 'block', false),
           ('*/wp-login.php', '%', '/wp-login.php%', 'block', false),
           ('*/cgi-bin/', '%', '/cgi-bin/%', 'block', false),
           ('*/checkout/', '%', '/checkout/%', 'block', false),
           ('*/*.exe$', '%', '/%.exe', 'block', false),
           ('*/*.zip$', '%', '/%.zip', 'block', false)
)
SELECT page_id, host, path, if(by_site, rules.rule, NULL) AS rule, coalesce(rules.verdict, 'allow') AS verdict,
       if(by_site, NULL, rules.rule) AS pattern
FROM located LEFT JOIN rules ON '.' || host LIKE '%.' || host_like AND path LIKE path_like
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY by_site DESC, length(rules.rule) DESC, rules.rule DESC) = 1
